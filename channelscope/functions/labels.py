"""Label expressions: comparison keys, title clean-up, audience tests, names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-2 country codes with the English names reports show for them.
COUNTRY_NAMES = {
    "US": "United States",
    "IN": "India",
    "ET": "Ethiopia",
    "GB": "United Kingdom",
    "CA": "Canada",
    "AU": "Australia",
    "DE": "Germany",
    "FR": "France",
    "BR": "Brazil",
    "MX": "Mexico",
    "NG": "Nigeria",
    "PK": "Pakistan",
    "ID": "Indonesia",
    "PH": "Philippines",
    "JP": "Japan",
    "KR": "South Korea",
    "ES": "Spain",
    "IT": "Italy",
    "NL": "Netherlands",
    "RU": "Russia",
    "ZA": "South Africa",
    "EG": "Egypt",
    "KE": "Kenya",
    "GH": "Ghana",
    "TR": "Turkey",
    "SA": "Saudi Arabia",
    "AE": "United Arab Emirates",
    "SG": "Singapore",
    "MY": "Malaysia",
}

# Label shown for a missing traffic source or country in SQL-style reports.
UNKNOWN_LABEL = "Unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_key(c: Column | str) -> Column:
    """Lower-case, then drop everything outside ``a-z`` and ``0-9``."""
    return F.regexp_replace(F.lower(_col(c)), "[^a-z0-9]+", "")


def fix_acronym(c: Column | str) -> Column:
    """Write the whole word ``Ai`` as ``AI`` (case-sensitive; Unicode letters,
    digits and underscore bound a word)."""
    return F.regexp_replace(_col(c), r"(?<![\p{L}\p{N}_])Ai(?![\p{L}\p{N}_])", "AI")


def short_title(c: Column | str) -> Column:
    """Text after the first ``:``, stripped of white space, else the whole
    text; then :func:`fix_acronym`."""
    text = _col(c)
    tail = F.regexp_extract(text, r"(?s)^[^:]*:(.*)$", 1)
    shortened = F.when(F.instr(text, ":") > 0, F.regexp_replace(tail, r"(?U)^\s+|\s+$", "")).otherwise(text)
    return fix_acronym(shortened)


def is_subscribed(c: Column | str, legacy: bool = False) -> Column:
    """Whether an audience label denotes subscribed viewers.

    The label, lower-cased, contains ``sub`` and not ``not``; so
    ``Unsubscribed`` counts as subscribed.  ``legacy=True`` drops the ``not``
    test, the original KPI rule under which ``Not subscribed`` counts too.
    """
    lowered = F.lower(_col(c))
    test = lowered.contains("sub")
    if not legacy:
        test = test & ~lowered.contains("not")
    return test


def country_name(c: Column | str) -> Column:
    """English name of an ISO-2 code (compared upper-cased); other texts pass
    through unchanged.  The 29-entry map is a literal, so this is a
    projection, not a join."""
    text = _col(c)
    names = F.create_map(*[F.lit(x) for kv in COUNTRY_NAMES.items() for x in kv])
    return F.coalesce(F.try_element_at(names, F.upper(text)), text)


def label_null(c: Column | str, label: str) -> Column:
    """Show NULL as ``label``."""
    return F.coalesce(_col(c), F.lit(label))
