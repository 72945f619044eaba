"""Refresh jobs: rebuild the marts, the whole daily job, and incremental merges.

Published tables are versioned (see touchline.sources.tables): a table is replaced
only once its new version is complete, the three marts only once all are, and a rerun
writes the same contents again.
"""

from __future__ import annotations

import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import cleaning, marts, reports, staging
from touchline.plans import feeds as feed_jobs
from touchline.plans.inputs import MART_TABLES, StoredMarts, read_input
from touchline.session import ensure_checkpoint_dir
from touchline.sources import feeds, tables

log = logging.getLogger(__name__)

SLICE = ["season", "league"]
RAW_SLICE = ["season", "league_code"]


_BUILD = dict(zip(MART_TABLES, (marts.league_standings, marts.team_form, marts.top_scorers)))


def _build_mart(name: str, raw: DataFrame, as_of: datetime | None) -> DataFrame:
    return _BUILD[name](staging.team_match_rows(staging.stage_matches(raw)), as_of)


def publish_marts(spark: SparkSession, raw: DataFrame, root: str, as_of: datetime | None) -> dict[str, int]:
    """Publish staged matches as a view and the three marts as tables, all at once; return row counts."""
    counts = tables.publish_together({name: _build_mart(name, raw, as_of) for name in MART_TABLES}, f"{root}/marts")
    staging.stage_matches(raw).createOrReplaceTempView("stg_matches")
    return {"stg_matches": spark.table("stg_matches").count()} | counts


def _counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(list(counts.items()), "table_name string, rows bigint")


def rebuild_marts(spark: SparkSession, tables_dir: str, as_of: datetime | None = marts.DEFAULT_AS_OF, warehouse=None):
    """Rebuild staged matches and the three marts from the raw table; report row counts."""
    root = feed_jobs._store(spark, tables_dir, warehouse)
    raw = read_input(spark, tables_dir, "match_rows")
    return _counts_frame(spark, publish_marts(spark, raw, root, as_of))


def league_pages(
    spark: SparkSession,
    tables_dir: str,
    store: str | None = None,
    as_of: datetime | None = marts.DEFAULT_AS_OF,
    warehouse: str | None = None,
) -> DataFrame:
    """A dashboard page per season and league, read from stored marts alone.

    `store` is a folder of marts that were published earlier; without it they are published first.
    """
    if store is None:
        store = feed_jobs._store(spark, tables_dir, warehouse)
        publish_marts(spark, read_input(spark, tables_dir, "match_rows"), store, as_of)
    stored = StoredMarts(spark, store)
    return reports.league_pages(stored.standings, stored.form, stored.scorers)


# the column that orders each mart
RANKS = dict(zip(MART_TABLES, ("rank", "form_rank", "league_rank")))
_CSV = {
    "fmt": "csv", "header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False
}


def export_marts(
    spark: SparkSession,
    tables_dir: str,
    store: str | None = None,
    as_of: datetime | None = marts.DEFAULT_AS_OF,
    warehouse: str | None = None,
) -> DataFrame:
    """Write each mart as CSV files in the dashboard's order, and return every row's place in them.

    `store` is a folder of marts that were published earlier; without it they are published
    first. Files of a mart, taken by name, hold its rows by league, season and rank. An
    earlier export stays in place until the new one of that mart is complete.
    """
    root = feed_jobs._store(spark, tables_dir, warehouse)
    if store is None:
        store = root
        publish_marts(spark, read_input(spark, tables_dir, "match_rows"), store, as_of)
    stored, places = StoredMarts(spark, store), []
    for (name, rank), mart in zip(RANKS.items(), (stored.standings, stored.form, stored.scorers)):
        tables.publish_table(marts.ordered_mart(mart, rank), f"{root}/exports/{name}", **_CSV)
        exported = tables.read_table(spark, f"{root}/exports/{name}", schema=mart.schema, **_CSV)
        places.append(marts.mart_positions(exported, rank).select(F.lit(name).alias("mart"), "*"))
    return reduce(DataFrame.unionByName, places)


def clean_match_history(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """One row per trustworthy match; the other rows go to the table `quarantined_matches` with their reasons."""
    staged = staging.stage_matches(read_input(spark, tables_dir, "match_rows"))
    matches, quarantined = cleaning.clean_matches(staged)
    root = feed_jobs._store(spark, tables_dir, warehouse)
    tables.publish_table(quarantined, f"{root}/quarantined_matches")
    return matches


def daily_refresh(
    spark: SparkSession,
    tables_dir: str,
    run_id: int = feed_jobs.DEFAULT_RUN,
    as_of: datetime | None = marts.DEFAULT_AS_OF,
    warehouse: str | None = None,
) -> DataFrame:
    """Ingest and gate a run, replace the raw table, rebuild staging and the marts.

    Feeds that were not received are reported and skipped; a failed gate raises
    before anything is written, so every table keeps its previous version.
    """
    ff = read_input(spark, tables_dir, "feed_files")
    skipped = feeds.feed_fetch_report(ff.where(F.col("run_id") == run_id)).where(~F.col("received"))
    for row in skipped.groupBy("last_status").count().collect():
        log.warning("run %s: %s feeds skipped (%s)", run_id, row["count"], row["last_status"])
    raw = feed_jobs.load_raw_table(spark, tables_dir, run_id, warehouse)
    root = feed_jobs._store(spark, tables_dir, warehouse)
    counts = {"raw_matches": raw.count()}
    counts.update(publish_marts(spark, raw, root, as_of))
    return _counts_frame(spark, counts)


def replaced_slices(feed_files: DataFrame, run_id: int) -> DataFrame:
    """(season, league_code) slices of a run whose every feed path was received."""
    report = feeds.feed_fetch_report(feed_files.where(F.col("run_id") == run_id))
    seasons = feed_files.where(F.col("run_id") == run_id).select("path", "season").distinct()
    per_slice = report.join(seasons, "path").groupBy("season", "league_code").agg(
        F.bool_and("received").alias("complete")
    )
    return per_slice


def merge_run(spark: SparkSession, tables_dir: str, run_id: int, root: str) -> DataFrame:
    """Gate the run, replace its fully received slices at once, and return the whole new table.

    Only replaced slices are stored; all others are read from match_rows, as it is now.
    A slice whose feed was received without a match becomes empty.
    """
    base = read_input(spark, tables_dir, "match_rows")
    store = f"{root}/history"
    incoming = feed_jobs.run_raw_rows(spark, tables_dir, run_id)
    slices = replaced_slices(read_input(spark, tables_dir, "feed_files"), run_id)
    for row in slices.where(~F.col("complete")).collect():
        log.warning("run %s: slice %s/%s kept, a feed was missing", run_id, row["season"], row["league_code"])
    complete = slices.where(F.col("complete")).select(*RAW_SLICE)
    new_rows = feed_jobs.align(incoming.join(complete, RAW_SLICE, "left_semi"), base.columns, keep_extra=False)
    tables.publish_slices({"rows": new_rows}, store, RAW_SLICE, complete)
    tables.compact_slices(spark, store, {"rows": base.schema})
    replaced = tables.read_manifest(spark, store).select("_slice")
    kept = base.withColumn("_slice", tables.slice_key(RAW_SLICE)).join(replaced, "_slice", "left_anti")
    return kept.select(*base.columns).unionByName(tables.read_slices(spark, store, "rows", base.schema))


def merge_run_into_history(
    spark: SparkSession, tables_dir: str, run_id: int = feed_jobs.DEFAULT_RUN, warehouse: str | None = None
) -> DataFrame:
    """Upsert one run's current-season feeds into the multi-season raw table, by slice."""
    root = feed_jobs._store(spark, tables_dir, warehouse)
    return merge_run(spark, tables_dir, run_id, root)


def fingerprint(raw: DataFrame, by=SLICE) -> DataFrame:
    """An order-insensitive digest of each slice's rows: row count and sum of row hashes."""
    return raw.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(F.xxhash64(*raw.columns).cast("decimal(38,0)")).alias("_hash")
    ).select(*by, F.concat_ws(":", "_rows", "_hash").alias("source"))


def upsert_mart_slices(
    spark: SparkSession,
    tables_dir: str,
    run_id: int = feed_jobs.DEFAULT_RUN,
    as_of: datetime | None = marts.DEFAULT_AS_OF,
    warehouse: str | None = None,
) -> DataFrame:
    """Merge a run, then rebuild only the (season, league) mart slices whose raw rows changed.

    The marts' manifest notes a digest of the raw rows that every slice was built from, and
    slices whose rows now differ are rebuilt. While the files of match_rows are the same as
    last time, only the slices that runs have replaced are read to find these. One manifest
    names the version of a slice in all three marts, so they change together or not at all.
    Returns the stored standings.
    """
    root = feed_jobs._store(spark, tables_dir, warehouse)
    merged = merge_run(spark, tables_dir, run_id, root)
    store, history = f"{root}/sliced", f"{root}/history"
    files = tables.files_digest(read_input(spark, tables_dir, "match_rows"))
    last = tables.read_table(spark, f"{store}/files")

    leagues = read_input(spark, tables_dir, "leagues").select("league_code", F.col("league_name").alias("league"))
    listed = read_input(spark, tables_dir, "feed_files").select(*RAW_SLICE).distinct().join(leagues, "league_code")
    if last is not None and last.first()["files"] == files:
        replaced = tables.read_manifest(spark, history).select("_slice")
        listed = listed.withColumn("_slice", tables.slice_key(RAW_SLICE)).join(replaced, "_slice", "left_semi")
        current = fingerprint(tables.read_slices(spark, history, "rows", merged.schema))
    else:
        current = fingerprint(merged)
    # empty slices that were not always empty count as changed, too
    empty = listed.select(*SLICE).distinct().join(current, SLICE, "left_anti").withColumn("source", F.lit("empty"))
    built = tables.read_manifest(spark, store).select("_slice", "source")
    current = current.unionByName(empty).withColumn("_slice", tables.slice_key(SLICE))
    # changed slices and their rows are fixed once, since every mart reads them
    ensure_checkpoint_dir(spark)
    stale = current.join(built, ["_slice", "source"], "left_anti").drop("_slice").checkpoint()
    # the few seasons they belong to are a filter that reaches the scan
    seasons = [r["season"] for r in stale.select("season").distinct().collect()]
    changed = merged.where(F.col("season").isin(seasons)).join(stale, SLICE, "left_semi").checkpoint()
    built = {name: _build_mart(name, changed, as_of) for name in MART_TABLES}
    tables.publish_slices(built, store, SLICE, stale)
    tables.compact_slices(spark, store, {name: mart.schema for name, mart in built.items()})
    # noted last: a run that stops before this looks at all rows again
    tables.publish_table(spark.createDataFrame([(files,)], "files string"), f"{store}/files")
    return tables.read_slices(spark, store, MART_TABLES[0], built[MART_TABLES[0]].schema)
