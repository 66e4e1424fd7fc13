"""Build small raw export tables for tests.

Channels, folders, file names and values here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from channelscope.sources.exports import Exports
from channelscope.sources.tables import LINE_TABLES, SCHEMAS, ExportTables

T0 = dt.datetime(2025, 6, 1, 12, 0, 0)

LINE_COLUMNS = {
    "content": ["content", "video_title", "video_publish_time", "duration", "views_from_playlist", "likes"],
    "traffic": ["traffic_source", "views"],
    "geography": ["geography", "views"],
    "subscriptions": ["subscription_status", "views"],
    "dates": ["views", "watch_time_hours", "average_view_duration", "average_percentage_viewed",
              "impressions_ctr", "unique_viewers", "playlist_saves", "subscribers_gained"],
}


def file_row(file_id, channel_id, folder, name=None, hours=0, header="Date,Views"):
    return (file_id, channel_id, folder, name or f"f{file_id}.csv", T0 + dt.timedelta(hours=hours), 100, header)


def line_rows(report, file_id, rows):
    """``rows`` are (line_no, date, {column: value}) with missing columns NULL."""
    cols = LINE_COLUMNS[report]
    return [(file_id, line_no, date, *[values.get(c) for c in cols]) for line_no, date, values in rows]


def make_exports(spark, files, lines, channels=None) -> Exports:
    """Exports over in-memory tables: ``files`` from :func:`file_row`,
    ``lines`` a dict report -> list of :func:`line_rows` rows."""
    export_files = spark.createDataFrame(files, SCHEMAS["export_files"])
    frames = {
        report: spark.createDataFrame(lines.get(report, []), SCHEMAS[table])
        for report, table in LINE_TABLES.items()
    }
    if channels is None:
        ids = sorted({f[1] for f in files if f[1] is not None})
        channels = [(i, f"handle-{i}", f"Channel {i}", "US", T0) for i in ids]
    chan = spark.createDataFrame(channels, SCHEMAS["channels"])
    return Exports(ExportTables(export_files=export_files, lines=frames, channels=chan))
