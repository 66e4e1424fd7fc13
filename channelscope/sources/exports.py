"""Choosing the current export of every channel and report, and reading it.

A channel exports each report into folders named ``<Report>_<handle>``; the
folder prefixes drift (``Traffic Source_`` / ``Traffic Sources_``) and a
folder holds several CSV snapshots.  Only the newest snapshot of the chosen
folder counts.  This module turns the file metadata into:

* the chosen folder per channel and report (prefix priority, then name),
* the current file per folder (newest modification time, then name, then id),
* the current lines of a report (lines of those files), and
* the data lines: current lines whose date reads under the file's format.

All of it is expressed as aggregations and joins.  The per-file tables (one row per
file) are broadcast to the lines unless there are millions of files; lines never are.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelscope.functions.readings import (
    ISO_FORMAT,
    MDY_FORMAT,
    MONTH_NAME_FORMAT,
    iso_date,
    mdy_date,
    month_name_date,
    strip_space,
)
from channelscope.sources.tables import REPORTS, ExportTables

# Folder-name prefixes of each report, in priority order; a folder matches
# when its name starts with the prefix, ignoring case.
REPORT_PREFIXES = {
    "content": ("Content_",),
    "traffic": ("Traffic Source_", "Traffic Sources_"),
    "geography": ("Geography_",),
    "subscriptions": ("Subscription_", "Subscription Status_"),
    "dates": ("Date_",),
}

# Per-file tables are broadcast up to this many files in all.  A report's current files
# are a small part of them, at about 100 bytes each.
MOST_BROADCAST_FILES = 4_000_000


def _prefix_rules() -> list[tuple[str, int, str]]:
    return [
        (report, rank, prefix)
        for report in REPORTS
        for rank, prefix in enumerate(REPORT_PREFIXES[report], start=1)
    ]


def folder_report(folder: Column) -> tuple[Column, Column, Column]:
    """(report, prefix, prefix rank) of a folder name; NULLs when no prefix matches."""
    lowered = F.lower(folder)
    report = prefix = rank = None
    for rep, rnk, pre in reversed(_prefix_rules()):
        cond = lowered.startswith(pre.lower())
        report = F.when(cond, F.lit(rep)) if report is None else F.when(cond, F.lit(rep)).otherwise(report)
        prefix = F.when(cond, F.lit(pre)) if prefix is None else F.when(cond, F.lit(pre)).otherwise(prefix)
        rank = F.when(cond, F.lit(rnk)) if rank is None else F.when(cond, F.lit(rnk)).otherwise(rank)
    return report, prefix, rank


def classify_files(export_files: DataFrame) -> DataFrame:
    """export_files plus ``report``, ``prefix`` and ``prefix_rank`` (NULL when
    the folder belongs to no known report, such as ``Device type_``)."""
    report, prefix, rank = folder_report(F.col("folder"))
    return export_files.withColumns({"report": report, "prefix": prefix, "prefix_rank": rank})


def chosen_folders(export_files: DataFrame) -> DataFrame:
    """One row per channel and report with a matching folder:
    ``channel_id, report, folder, prefix, candidates``."""
    files = classify_files(export_files).where(
        F.col("channel_id").isNotNull() & F.col("report").isNotNull()
    )
    best = F.min(F.struct("prefix_rank", "folder", "prefix"))
    return (
        files.groupBy("channel_id", "report")
        .agg(best.alias("best"), F.count_distinct("folder").alias("candidates"))
        .select(
            "channel_id",
            "report",
            F.col("best.folder").alias("folder"),
            F.col("best.prefix").alias("prefix"),
            "candidates",
        )
    )


def latest_files(export_files: DataFrame) -> DataFrame:
    """One row per distinct folder text: ``folder, files, file_id, file_name,
    modified_at`` of its current file (newest, then greatest name, then id)."""
    newest = F.max(F.struct("modified_at", "file_name", "file_id"))
    return (
        export_files.groupBy("folder")
        .agg(F.count(F.lit(1)).alias("files"), newest.alias("newest"))
        .select(
            "folder",
            "files",
            F.col("newest.file_id").alias("file_id"),
            F.col("newest.file_name").alias("file_name"),
            F.col("newest.modified_at").alias("modified_at"),
        )
    )


def current_files(export_files: DataFrame) -> DataFrame:
    """The current file of every chosen folder:
    ``channel_id, report, folder, prefix, file_id, file_name, modified_at``."""
    latest = latest_files(export_files).drop("files")
    return chosen_folders(export_files).drop("candidates").join(latest, "folder")


def join_files(lines: DataFrame, files: DataFrame, few_files: bool) -> DataFrame:
    """``lines`` joined on ``file_id`` with ``files``, a table of one row per file.

    Spark estimates tables by their compressed size, so left to itself it may take
    millions of short lines for the smaller side and gather them on the driver.
    """
    return lines.join(files.hint("broadcast" if few_files else "merge"), "file_id")


def date_readings(text: Column) -> dict[str, Column]:
    """The reading of a stripped date text in each format; it is parsed only in the
    format whose separator it has."""
    return {
        ISO_FORMAT: F.when(text.contains("-"), iso_date(text, stripped=True)),
        MDY_FORMAT: F.when(text.contains("/"), mdy_date(text, stripped=True)),
        MONTH_NAME_FORMAT: F.when(text.contains(","), month_name_date(text, stripped=True)),
    }


def format_counts(lines: DataFrame) -> DataFrame:
    """Per file: its ``lines`` and those that read in each format (``n_iso``, ``n_mdy``,
    ``n_mon``).  Counts combine before the shuffle, which carries a row per file."""
    readings = date_readings(strip_space("date"))
    return lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count(x).alias(name) for name, x in zip(("n_iso", "n_mdy", "n_mon"), readings.values())],
    )


def file_date_formats(lines: DataFrame) -> DataFrame:
    """The date format each file settles on: ``file_id, format, parsed, rejected``.

    ISO when any date text of the file reads as ISO, else ``M/d/yyyy`` when any
    reads so, else ``MMM d, yyyy`` when any does, else NULL.  The choice is per
    file, never per line.  ``parsed``/``rejected`` count the file's lines with
    and without a date reading under that format.
    """
    stats = format_counts(lines)
    fmt = (
        F.when(F.col("n_iso") > 0, F.lit(ISO_FORMAT))
        .when(F.col("n_mdy") > 0, F.lit(MDY_FORMAT))
        .when(F.col("n_mon") > 0, F.lit(MONTH_NAME_FORMAT))
    )
    parsed = (
        F.when(F.col("n_iso") > 0, F.col("n_iso"))
        .when(F.col("n_mdy") > 0, F.col("n_mdy"))
        .otherwise(F.col("n_mon"))
    )
    return stats.select(
        "file_id",
        fmt.alias("format"),
        parsed.alias("parsed"),
        (F.col("lines") - parsed).alias("rejected"),
    )


def date_reading(date_text: Column, fmt: Column) -> Column:
    """A line's date under its file's format; only that format's parser runs."""
    text = strip_space(date_text)
    return (
        F.when(fmt == ISO_FORMAT, iso_date(text, stripped=True))
        .when(fmt == MDY_FORMAT, mdy_date(text, stripped=True))
        .when(fmt == MONTH_NAME_FORMAT, month_name_date(text, stripped=True))
    )


def read_dates(lines: DataFrame, few_files: bool = False) -> DataFrame:
    """``lines`` with ``date`` replaced by its date reading and the raw text
    kept as ``date_text``.  The per-file format comes from the same lines; those of
    ``few_files`` are broadcast, so that the lines aren't shuffled."""
    formats = file_date_formats(lines).select("file_id", "format")
    with_fmt = join_files(lines, formats, True) if few_files else lines.join(formats, "file_id")
    reading = date_reading(F.col("date"), F.col("format"))
    return with_fmt.withColumn("date_text", F.col("date")).withColumn("date", reading).drop("format")


class Exports:
    """Current exports of a set of raw tables, as lazy DataFrames.

    Sub-plans are built once per instance, so a query that reads several
    reports shares the folder and file choice.
    """

    def __init__(self, tables: ExportTables, keep_lines: bool = False):
        self.tables = tables
        # Runs that compute many outputs from the same lines keep each report's
        # read lines persisted (memory, spilling to disk) until release().
        self.keep_lines = keep_lines
        self._kept: dict[str, DataFrame] = {}

    @classmethod
    def read(cls, spark, root: str) -> "Exports":
        return cls(ExportTables.read(spark, root))

    @property
    def channels(self) -> DataFrame:
        return self.tables.channels

    @property
    def export_files(self) -> DataFrame:
        return self.tables.export_files

    @cached_property
    def classified_files(self) -> DataFrame:
        return classify_files(self.export_files)

    @cached_property
    def chosen_folders(self) -> DataFrame:
        return chosen_folders(self.export_files)

    @cached_property
    def latest_files(self) -> DataFrame:
        return latest_files(self.export_files)

    @cached_property
    def current_files(self) -> DataFrame:
        return current_files(self.export_files)

    @cached_property
    def few_files(self) -> bool:
        """Whether per-file tables are small enough to broadcast; never in a session
        that switches broadcasts off."""
        limit = self.export_files.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
        return not limit.startswith("-") and self.export_files.count() <= MOST_BROADCAST_FILES

    def current_files_of(self, report: str) -> DataFrame:
        return self.current_files.where(F.col("report") == report)

    def current_lines(self, report: str) -> DataFrame:
        """Lines of the current file of each chosen folder of ``report``,
        with ``channel_id`` and ``folder``; junk and repeated lines kept."""
        files = self.current_files_of(report).select("file_id", "channel_id", "folder")
        return join_files(self.tables.line_table(report), files, self.few_files)

    def read_lines(self, report: str) -> DataFrame:
        """Current lines with the date reading in ``date`` (NULL when it fails)."""
        if report in self._kept:
            return self._kept[report]
        lines = read_dates(self.current_lines(report), self.few_files)
        if self.keep_lines:
            lines = lines.persist(StorageLevel.MEMORY_AND_DISK)
            self._kept[report] = lines
        return lines

    def release(self) -> None:
        """Drop the lines kept for a run."""
        for lines in self._kept.values():
            lines.unpersist()
        self._kept.clear()

    def all_read_lines(self, report: str) -> DataFrame:
        """Every line of ``report``'s line table, current or not, with the
        date reading of its own file and the file's ``channel_id``."""
        files = self.export_files.select("file_id", "channel_id")
        return read_dates(self.tables.line_table(report).join(files, "file_id", "left"), self.few_files)

    def data_lines(self, report: str) -> DataFrame:
        """Current lines whose date reads; each occurrence counts."""
        return self.read_lines(report).where(F.col("date").isNotNull())
