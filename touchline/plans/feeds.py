"""Feed jobs: fetch report, gate, header drift, bad lines, snapshots and the raw load."""

from __future__ import annotations

import hashlib
import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import session
from touchline.sources import archive, feeds, tables
from touchline.plans.inputs import read_input

log = logging.getLogger(__name__)

DEFAULT_RUN = 20270109

# column names of the raw match table, in order, as loaded from the feed header
RAW_COLUMNS = [
    "div", "date", "time", "hometeam", "awayteam", "fthg", "ftag", "ftr", "hthg", "htag", "htr", "referee",
    "hst", "ast", "hc", "ac", "hy", "ay", "hr", "ar", "oddh", "oddd", "odda", "maxh", "maxd", "maxa",
    "avg_over_2_5", "avg_under_2_5", "ahline", "ahh", "aha", "attendance", "venue", "home", "away",
    "season", "league", "league_code", "extracted_at",
]


class GateFailed(RuntimeError):
    """A run failed the raw quality gate or received no file; nothing was loaded."""


def raw_column_name(name: str) -> str:
    """Feed header name as a raw table column: lower case, '>' and '<' spelt out, other marks as '_'."""
    lowered = name.lower().replace(">", "_over_").replace("<", "_under_")
    return re.sub(r"[^0-9a-z_]", "_", lowered)


def _feeds(spark: SparkSession, tables_dir: str):
    return (read_input(spark, tables_dir, n) for n in ("feed_files", "feed_lines", "leagues"))


def feed_fetch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and path: attempts, received or skipped, last failure; empty runs flagged."""
    return feeds.feed_fetch_report(read_input(spark, tables_dir, "feed_files"))


def validate_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five raw checks of every run's combined snapshot."""
    ff, fl, lg = _feeds(spark, tables_dir)
    return feeds.validate_feeds(ff, feeds.parse_feeds(ff, fl, lg))


def header_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header, BOM, line ends, missing core columns and order of every received file."""
    ff, fl, _ = _feeds(spark, tables_dir)
    return feeds.header_drift_report(ff, fl)


def feed_row_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines with a wrong field count, only empty fields or a missing team."""
    ff, fl, lg = _feeds(spark, tables_dir)
    return feeds.feed_row_issues(feeds.parse_feeds(ff, fl, lg))


def ingest_feeds(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """Combined, tagged rows of the received feeds of one run (default: every run)."""
    ff, fl, lg = _feeds(spark, tables_dir)
    return feeds.ingest_feeds(ff, fl, lg, run_id)


def feed_changes_between_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches added, removed or changed in each feed since its previous received run."""
    ff, fl, lg = _feeds(spark, tables_dir)
    return feeds.feed_changes_between_runs(feeds.parse_feeds(ff, fl, lg))


def _store(spark: SparkSession, tables_dir: str, warehouse: str | None) -> str:
    """Published tables of one input folder live in their own part of the warehouse."""
    root = warehouse or session.warehouse(spark)
    tag = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:32]
    return f"{root}/{tag}"


def write_snapshot(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write every run's combined feed rows as one CSV data set under a header of its own columns.

    Lines are read and parsed once for all runs; each run then writes its own share. A run's
    earlier snapshot is replaced only once the new one is complete; a run with no received
    file writes nothing, keeps it and reports 0. Rows are counted by reading back what was written.
    """
    ff, fl, lg = _feeds(spark, tables_dir)
    root = _store(spark, tables_dir, warehouse) + "/snapshots"
    parsed = feeds.parse_feeds(ff, fl, lg)
    rows = session.stored(feeds.ingest_rows(parsed), "feed-rows", "run_id")
    columns = feeds.run_columns(parsed)
    received = ff.groupBy("run_id").agg(F.bool_or(F.col("status") == "ok").alias("received")).collect()
    as_csv = {"fmt": "csv", "header": True, "escape": '"'}
    written = []
    for run_id, any_received in received:
        count = 0
        if any_received:
            own = [F.col(f"`{c}`") for c in [*columns.get(run_id, []), *feeds.TAG_COLUMNS]]
            snapshot = f"{root}/run_id={run_id}"
            tables.publish_table(rows.where(F.col("run_id") == run_id).select(*own), snapshot, **as_csv)
            count = tables.read_table(spark, snapshot, **as_csv).count()
        written.append((run_id, count))
    return spark.createDataFrame(written, "run_id long, rows_written long")


def gate(feed_files: DataFrame, parsed: feeds.ParsedFeeds, run_id: int) -> None:
    """Raise GateFailed naming every failed check of the run (only five rows reach the driver)."""
    report = feeds.validate_feeds(feed_files.where(F.col("run_id") == run_id), parsed).collect()
    failed = [r["check_name"] for r in sorted(report, key=lambda r: r["check_order"]) if not r["passed"]]
    if not report:
        raise GateFailed(f"run {run_id} has no fetch attempts")
    if failed:
        raise GateFailed(f"run {run_id} failed checks: {', '.join(failed)}")


def run_raw_rows(spark: SparkSession, tables_dir: str, run_id: int) -> DataFrame:
    """A gated run's rows with raw column names; raises GateFailed when the run fails."""
    ff, fl, lg = _feeds(spark, tables_dir)
    parsed = feeds.parse_feeds(ff, fl, lg, run_id)
    gate(ff, parsed, run_id)
    rows = feeds.ingest_rows(parsed).drop("run_id", "file_id", "line_no")
    return rows.select([F.col(f"`{c}`").alias(raw_column_name(c)) for c in rows.columns])


def align(df: DataFrame, columns: list[str], keep_extra: bool) -> DataFrame:
    """Select `columns` in order (null where missing), then any others if `keep_extra`."""
    extra = [c for c in df.columns if c not in columns] if keep_extra else []
    picked = [F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in columns]
    return df.select(*picked, *extra)


def load_raw_table(
    spark: SparkSession, tables_dir: str, run_id: int = DEFAULT_RUN, warehouse: str | None = None
) -> DataFrame:
    """Replace the raw match table with one gated run, by name; returns the loaded rows."""
    rows = run_raw_rows(spark, tables_dir, run_id)
    root = _store(spark, tables_dir, warehouse) + "/raw_matches"
    tables.publish_table(align(rows, RAW_COLUMNS, keep_extra=True), root)
    loaded = align(tables.read_table(spark, root), RAW_COLUMNS, keep_extra=True)
    log.info("run %s: %s rows loaded", run_id, loaded.count())
    return loaded


def load_csv_archive(
    spark: SparkSession,
    tables_dir: str,
    folder: str | None = None,
    extracted_at: str = "2027-01-10T06:00:00",
    warehouse: str | None = None,
) -> DataFrame:
    """Load a folder tree of league CSV files into one raw match table and return its rows.

    Without `folder` the received feeds are first written out as such a tree. Files that
    cannot be read by their header are left out and listed in the table `skipped_files`.
    """
    ff, fl, lg = _feeds(spark, tables_dir)
    root = _store(spark, tables_dir, warehouse)
    if folder is None:
        folder = f"{root}/archive/{tables.new_version()}"
        archive.write_files(ff, fl, folder)
    rows, skipped = archive.read_archive(spark, folder, lg, RAW_COLUMNS, extracted_at)
    tables.publish_table(skipped, f"{root}/skipped_files")
    n_skipped = tables.read_table(spark, f"{root}/skipped_files").count()
    if n_skipped:
        log.warning("%s files skipped, see %s/skipped_files", n_skipped, root)
    tables.publish_table(rows, f"{root}/archive_matches")
    loaded = tables.read_table(spark, f"{root}/archive_matches")
    log.info("%s rows loaded from %s", loaded.count(), folder)
    return loaded
