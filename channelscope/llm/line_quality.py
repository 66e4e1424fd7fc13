"""Line-first text cleaning, in DataFrame expressions only.

Each line of a text faces three rules: it must read as prose rather than as a
menu (navigation), keep to ordinary punctuation, and not be a site's standing
phrase (boilerplate).  Lines that fail are removed, and a text that loses too
much of itself is rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope.llm.storage import read_table

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MAX_LOST_PERCENT = 30

_BLANKS = r"[\x20\x09-\x0D]+"
_SYMBOLS = r"[#*$%&|<>]"
# Separators of menus and breadcrumbs, standing alone between words.
_MENU_MARKS = r"[|»›•·](?=[\x20\x09-\x0D]|$)"
# A menu may also have one item a line: this many short lines or more in a row, none
# of which ends like a sentence or goes on like one.
_ITEM_CHARS = 25
_ITEM = r"[\p{L}\p{N}\x20\x09\x0D&/'’-]*\p{L}[\p{L}\p{N}\x20\x09\x0D&/'’-]*"
_MENU_LINES = 5
# Marks that prose uses sparingly: repeated ! and ?, and symbols.
_LOUD_MARKS = r"[!?]{2,}|[#*$%&|<>]+"
# Standing phrases of web pages; they count in short lines only.
_BOILERPLATE = (
    r"(?i)\b(accept (all )?cookies|cookie policy|privacy policy|terms of (use|service)|"
    r"all rights reserved|enable javascript|log ?in|sign (in|up)|subscribe (now|to our)|"
    r"read more|share this|skip to content|back to top|lorem ipsum|"
    r"cookies akzeptieren|datenschutzerklärung|nutzungsbedingungen|alle rechte vorbehalten|jetzt anmelden|"
    r"weiterlesen|zum inhalt springen|nach oben|"
    r"accepter (tous )?les cookies|politique de confidentialité|conditions d'utilisation|tous droits réservés|"
    r"se connecter|lire la suite|aller au contenu|haut de page|"
    r"aceptar (todas )?las cookies|política de (privacidad|cookies)|términos de uso|todos los derechos reservados|"
    r"iniciar sesión|leer más|saltar al contenido|volver arriba)\b"
)
_BOILERPLATE_CHARS = 120
# Prose has no more than one such mark in this many characters.
_CHARS_PER_MARK = 30


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside windows of five that occur at least twice in ``words``."""

    def covered(starts: Column) -> Column:
        # Windows overlap: each adds the words past the end of the one before.
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda seen, start: F.struct(
                (seen["n"] + start + WINDOW - F.greatest(start, seen["end"])).alias("n"),
                (start + WINDOW).alias("end"),
            ),
            lambda seen: seen["n"],
        )

    def starts_of_repeats(windows: Column) -> Column:
        """Sorted by hash, equal windows are neighbours."""
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeats = _once(ordered, lambda o: F.filter(
            o, lambda x, k: x["h"].eqNullSafe(F.get(o, k - 1)["h"]) | x["h"].eqNullSafe(F.get(o, k + 1)["h"])
        ))
        return F.sort_array(F.transform(repeats, lambda x: x["i"]))

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]),
    )
    return F.when(F.size(words) <= WINDOW, 0).otherwise(_once(windows, lambda w: F.when(
        F.size(F.array_distinct(w)) == F.size(w), 0
    ).otherwise(covered(starts_of_repeats(w)))))


def _good_line(line: Column) -> Column:
    """Whether a line passes the navigation, punctuation and boilerplate rules."""
    menu = F.regexp_count(line, F.lit(_MENU_MARKS)) * _CHARS_PER_MARK > F.length(line)
    loud = F.regexp_count(line, F.lit(_LOUD_MARKS)) * _CHARS_PER_MARK > F.length(line)
    standing = (F.length(line) < _BOILERPLATE_CHARS) & line.rlike(_BOILERPLATE)
    return ~(menu | loud | standing)


def _good_lines(lines: Column) -> Column:
    """The lines that pass all rules, in order."""
    # A character per line: 1 for an item, then m for one in a long enough row of them.
    items = F.array_join(F.transform(lines, lambda x: F.when(
        (F.length(x) <= _ITEM_CHARS) & x.rlike(f"^{_ITEM}$"), "1").otherwise("0")), "")
    within = "|".join(f"(?<=1{{{k}}})1(?=1{{{_MENU_LINES - 1 - k}}})" for k in range(_MENU_LINES))
    marked = F.split(F.regexp_replace(items, within, "m"), "")
    return _once(marked, lambda m: F.filter(lines, lambda x, i: (F.get(m, i) != "m") & _good_line(x)))


def clean_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with line-cleaned text and the figures behind each verdict.

    Adds ``clean_text`` (the lines that pass, in order), ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``lost_chars``, ``base_failed`` (too short or too repetitive) and ``kept``;
    columns of these names are replaced.  A null text counts as empty, and an
    empty text is not kept.  Windows of words are compared by 64-bit hash.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    of_words = _once(F.array_remove(F.split(text, _BLANKS), ""), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).cast("long").alias("n_repeat_words"),
    ))
    of_lines = _once(F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")), lambda x: F.struct(
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.length(F.array_join(x, "")).cast("long").alias("line_chars"),
        _good_lines(x).alias("good"),
    ))
    measured = docs.withColumns({"_words": of_words, "_lines": of_lines})
    lost = F.col("_lines.line_chars") - F.length(F.array_join("_lines.good", ""))
    return (
        measured.withColumns({
            "clean_text": F.array_join("_lines.good", "\n"),
            "n_words": F.col("_words.n_words"),
            "word_chars": F.col("_words.word_chars"),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOLS)).cast("long"),
            "n_dup_lines": F.col("_lines.n_dup_lines"),
            "n_repeat_words": F.col("_words.n_repeat_words"),
            "lost_chars": lost,
            "base_failed": (F.col("_words.n_words") < MIN_WORDS)
            | (100 * F.col("_words.n_repeat_words") > MAX_REPEATED_PERCENT * F.col("_words.n_words")),
            "_little_lost": 100 * lost <= MAX_LOST_PERCENT * F.col("_lines.line_chars"),
        })
        .withColumn("kept", ~F.col("base_failed") & F.col("_little_lost"))
        .drop("_words", "_lines", "_little_lost")
    )


def document_line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Line-cleaning figures and verdict of every document."""
    return clean_lines(read_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "lost_chars",
    )
