"""Column functions on small inputs built here, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from channelscope.functions.labels import country_name, fix_acronym, is_subscribed, normalize_key, short_title
from channelscope.functions.readings import (
    count_reading,
    date_in_format,
    decimal_reading,
    iso_date,
    mdy_date,
    month_name_date,
)


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def mapped(spark, values, expr, dtype="string"):
    rows = one_column(spark, values, dtype).select("v", expr(F.col("v")).alias("out")).collect()
    return {r["v"]: r["out"] for r in rows}


def test_count_reading(spark):
    got = mapped(spark, ["12", " 12 ", "12.0", "12.", "-3", "2.5", "1,012", "n/a", "", "—", None,
                         "99999999999999999999", "\t7\n"], count_reading)
    assert got == {"12": 12, " 12 ": 12, "12.0": 12, "12.": 12, "-3": -3, "2.5": None, "1,012": None,
                   "n/a": None, "": None, "—": None, None: None, "99999999999999999999": None, "\t7\n": 7}


def test_decimal_reading(spark):
    got = mapped(spark, ["2.5", "-1", " 0.25 ", "1,200", "NaN", "1d", "", None, ".5"], decimal_reading)
    assert got == {"2.5": 2.5, "-1": -1.0, " 0.25 ": 0.25, "1,200": None, "NaN": None, "1d": None,
                   "": None, None: None, ".5": None}


def test_date_readings(spark):
    texts = ["2025-03-04", " 2025-03-04 ", "2025-02-30", "2025-3-4", "3/4/2025", "03/04/2025",
             "003/4/2025", "Mar 4, 2025", "Mar 04, 2025", "mar 4, 2025", "Sept 4, 2025", "Total", None]
    iso = mapped(spark, texts, iso_date)
    mdy = mapped(spark, texts, mdy_date)
    mon = mapped(spark, texts, month_name_date)
    d = dt.date(2025, 3, 4)
    assert iso["2025-03-04"] == d and iso[" 2025-03-04 "] == d
    assert iso["2025-02-30"] is None and iso["2025-3-4"] is None and iso["3/4/2025"] is None
    assert mdy["3/4/2025"] == d and mdy["03/04/2025"] == d
    assert mdy["003/4/2025"] is None and mdy["2025-03-04"] is None
    assert mon["Mar 4, 2025"] == d and mon["Mar 04, 2025"] == d
    assert mon["mar 4, 2025"] is None and mon["Sept 4, 2025"] is None
    assert iso["Total"] is None and mdy[None] is None


def test_date_in_other_format(spark):
    got = mapped(spark, ["04.03.2025", "4.3.2025"], lambda c: date_in_format(c, "dd.MM.yyyy"))
    assert got["04.03.2025"] == dt.date(2025, 3, 4)


def test_normalize_key(spark):
    got = mapped(spark, ["YouTube search", "youtube  SEARCH ", "Külön-út", "%", None], normalize_key)
    assert got == {"YouTube search": "youtubesearch", "youtube  SEARCH ": "youtubesearch",
                   "Külön-út": "klnt", "%": "", None: None}


def test_fix_acronym(spark):
    got = mapped(spark, ["Ai now", "ai and AI", "Aid Ai2", "Ai: the Ai's way", "ÄAi Aiß _Ai Ai",
                         "(Ai)", "Ai Ai Ai"], fix_acronym)
    assert got == {
        "Ai now": "AI now",
        "ai and AI": "ai and AI",
        "Aid Ai2": "Aid Ai2",
        "Ai: the Ai's way": "AI: the AI's way",
        "ÄAi Aiß _Ai Ai": "ÄAi Aiß _Ai AI",
        "(Ai)": "(AI)",
        "Ai Ai Ai": "AI AI AI",
    }


def test_short_title(spark):
    got = mapped(spark, ["Show 1: Ai: Aid", "Ai now", "Ep 2:\t Ai talk 　", "no colon here ", "x:"],
                 short_title)
    assert got == {"Show 1: Ai: Aid": "AI: Aid", "Ai now": "AI now", "Ep 2:\t Ai talk 　": "AI talk",
                   "no colon here ": "no colon here ", "x:": ""}


def test_is_subscribed(spark):
    labels = ["Subscribed", " subscribed", "Unsubscribed", "Not subscribed", "not SUBSCRIBED", "Other", None]
    assert mapped(spark, labels, is_subscribed) == {
        "Subscribed": True, " subscribed": True, "Unsubscribed": True, "Not subscribed": False,
        "not SUBSCRIBED": False, "Other": False, None: None,
    }
    legacy = mapped(spark, labels, lambda c: is_subscribed(c, legacy=True))
    assert legacy["Not subscribed"] is True


def test_country_name(spark):
    got = mapped(spark, ["US", "us", " us", "NA", "ZZ", "Unknown", "gb"], country_name)
    assert got == {"US": "United States", "us": "United States", " us": " us", "NA": "NA", "ZZ": "ZZ",
                   "Unknown": "Unknown", "gb": "United Kingdom"}
