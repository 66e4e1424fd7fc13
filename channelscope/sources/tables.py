"""The raw tables of a bulk export ingest.

``export_files`` holds one row per exported CSV file (folder, name,
modification time, header line); each report has a line table holding every
data line of every file, values as text.  ``channels`` lists the channels.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# The five reports, in the order reports list them.
REPORTS = ("content", "traffic", "geography", "subscriptions", "dates")

# Line table of each report.
LINE_TABLES = {
    "content": "content_lines",
    "traffic": "traffic_lines",
    "geography": "geography_lines",
    "subscriptions": "subscription_lines",
    "dates": "daily_lines",
}

# The text column holding each report's view measure.
MEASURE_COLUMNS = {
    "content": "views_from_playlist",
    "traffic": "views",
    "geography": "views",
    "subscriptions": "views",
    "dates": "views",
}


# Declared columns of the raw tables; every line value is text.
_LINE_KEYS = "file_id bigint, line_no int, date string"
SCHEMAS = {
    "channels": "channel_id bigint, handle string, title string, country string, created_at timestamp",
    "export_files": "file_id bigint, channel_id bigint, folder string, file_name string, "
                    "modified_at timestamp, size_bytes bigint, header string",
    "file_columns": "file_id bigint, loaded_into array<string>",
    "content_lines": _LINE_KEYS + ", content string, video_title string, video_publish_time string, "
                     "duration string, views_from_playlist string, likes string",
    "traffic_lines": _LINE_KEYS + ", traffic_source string, views string",
    "geography_lines": _LINE_KEYS + ", geography string, views string",
    "subscription_lines": _LINE_KEYS + ", subscription_status string, views string",
    "daily_lines": _LINE_KEYS + ", views string, watch_time_hours string, average_view_duration string, "
                   "average_percentage_viewed string, impressions_ctr string, unique_viewers string, "
                   "playlist_saves string, subscribers_gained string",
}


class _LazyTables(Mapping):
    """Line tables by report, each read on first use."""

    def __init__(self, load):
        self._load = load
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, report: str) -> DataFrame:
        if report not in self._frames:
            if report not in LINE_TABLES:
                raise KeyError(report)
            self._frames[report] = self._load(LINE_TABLES[report])
        return self._frames[report]

    def __iter__(self):
        return iter(LINE_TABLES)

    def __len__(self) -> int:
        return len(LINE_TABLES)


def _optional(read: Callable[[str], DataFrame], name: str) -> DataFrame | None:
    """The table, or None if there is none of that name."""
    try:
        return read(name)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error) and "Path does not exist" not in str(error):
            raise
        return None


@dataclass(frozen=True)
class ExportTables:
    """Lazy DataFrames over the raw tables."""

    export_files: DataFrame
    lines: Mapping[str, DataFrame]
    channels: DataFrame | None = None
    # For each name of a file's header, the line-table column with its values.
    file_columns: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "ExportTables":
        """Read ``<root>/<table>.parquet`` for every raw table, with the
        declared schemas (no footer sampling to infer them)."""
        root = root.rstrip("/")

        def table(name: str) -> DataFrame:
            return spark.read.schema(SCHEMAS[name]).parquet(f"{root}/{name}.parquet")

        return cls(
            export_files=table("export_files"),
            lines=_LazyTables(table),
            channels=table("channels"),
            file_columns=_optional(table, "file_columns"),
        )

    @classmethod
    def read_optional(cls, spark: SparkSession, root: str) -> "ExportTables":
        """Like :meth:`read`, but a missing line table reads as an empty
        table with its declared columns instead of failing."""
        root = root.rstrip("/")

        def table(name: str) -> DataFrame:
            found = _optional(lambda x: spark.read.schema(SCHEMAS[x]).parquet(f"{root}/{x}.parquet"), name)
            return spark.createDataFrame([], SCHEMAS[name]) if found is None else found

        return cls(
            export_files=table("export_files"),
            lines=_LazyTables(table),
            channels=table("channels"),
            file_columns=table("file_columns"),
        )

    def line_table(self, report: str) -> DataFrame:
        return self.lines[report]
