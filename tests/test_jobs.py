"""Publishing jobs, streaming and queries without reference SQL, checked by brute force."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tests.compare import normalise
from touchline.operators import  marts, reports, staging
from touchline.plans import dashboard, feeds, matches, refresh
from touchline.plans.inputs import MatchData, StoredMarts, read_input
from touchline.sources.tables import current_version, read_slices


def _fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_failed_gate_keeps_previous_table(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    wh = _fresh()
    first = feeds.load_raw_table(spark, tables, 20270109, warehouse=wh).count()
    with pytest.raises(feeds.GateFailed, match="row_count"):
        feeds.load_raw_table(spark, tables, 20270110, warehouse=wh)
    root = feeds._store(spark, tables, wh) + "/raw_matches"
    from touchline.sources.tables import read_table

    assert read_table(spark, root).count() == first


def test_daily_refresh_counts_match_queries(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    counts = {r["table_name"]: r["rows"] for r in refresh.daily_refresh(spark, tables, warehouse=_fresh()).collect()}
    raw = feeds.load_raw_table(spark, tables, 20270109, warehouse=_fresh())
    tm = staging.team_match_rows(staging.stage_matches(raw))
    assert counts["raw_matches"] == raw.count() == counts["stg_matches"]
    assert counts["fct_league_standings"] == marts.league_standings(tm).count()
    assert counts["fct_team_form"] == marts.team_form(tm).count()


def test_snapshot_rows_match_ingest(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    written = {r["run_id"]: r["rows_written"] for r in feeds.write_snapshot(spark, tables, warehouse=_fresh()).collect()}
    ingested = {r["run_id"]: r["count"] for r in feeds.ingest_feeds(spark, tables).groupBy("run_id").count().collect()}
    assert written == {run: ingested.get(run, 0) for run in written}


def test_upsert_equals_full_rebuild_and_merge_is_idempotent(spark, data_root):
    tables = os.path.join(data_root, "odd")
    wh = _fresh()
    stored = refresh.upsert_mart_slices(spark, tables, warehouse=wh)
    merged = refresh.merge_run_into_history(spark, tables, warehouse=wh)
    again = refresh.merge_run_into_history(spark, tables, warehouse=wh)
    assert normalise(merged.collect()) == normalise(again.collect())
    rebuilt = marts.league_standings(staging.team_match_rows(staging.stage_matches(merged)))
    assert normalise(stored.select(*rebuilt.columns).collect()) == normalise(rebuilt.collect())


def _tables(spark, data_root, raw=None, lines=None) -> str:
    """A folder with the small input tables, some replaced; every table is a folder of files."""
    folder = _fresh()
    for name in ("leagues", "feed_files", "feed_lines", "match_rows"):
        table = {"match_rows": raw, "feed_lines": lines}.get(name)
        table = read_input(spark, os.path.join(data_root, "sf0.001"), name) if table is None else table
        table.repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _stored_marts(spark, tables, wh):
    root = feeds._store(spark, tables, wh)
    merged = refresh.merge_run_into_history(spark, tables, warehouse=wh)
    for name in refresh.MART_TABLES:
        rebuilt = refresh._build_mart(name, merged, marts.DEFAULT_AS_OF)
        stored = read_slices(spark, f"{root}/sliced", name, rebuilt.schema)
        yield name, normalise(stored.collect()), normalise(rebuilt.collect())


def _failing(mart):
    """The mart, but writing its rows fails."""
    return lambda tm, as_of: mart(tm, as_of).withColumn("team", F.expr("raise_error('stopped')").cast("string"))


def test_marts_change_together_or_not_at_all(spark, data_root, monkeypatch):
    raw = read_input(spark, os.path.join(data_root, "sf0.001"), "match_rows")
    tables, wh = _tables(spark, data_root, raw.where("season < '2000'")), _fresh()
    refresh.rebuild_marts(spark, tables, warehouse=wh)
    root = feeds._store(spark, tables, wh)

    def stored():
        found = StoredMarts(spark, root)
        return [normalise(mart.collect()) for mart in (found.standings, found.form, found.scorers)]

    before = stored()
    raw.where("season >= '2000'").write.mode("append").parquet(f"{tables}/match_rows.parquet")
    for name in refresh.MART_TABLES:
        with monkeypatch.context() as patched:
            patched.setitem(refresh._BUILD, name, _failing(refresh._BUILD[name]))
            with pytest.raises(Exception, match="stopped"):
                refresh.rebuild_marts(spark, tables, warehouse=wh)
        assert stored() == before
    counts = {r["table_name"]: r["rows"] for r in refresh.rebuild_marts(spark, tables, warehouse=wh).collect()}
    after = stored()
    assert all(len(new) > len(old) for new, old in zip(after, before))
    assert [counts[name] for name in refresh.MART_TABLES] == [len(mart) for mart in after]


def test_marts_of_no_rows_are_empty(spark, data_root):
    raw = read_input(spark, os.path.join(data_root, "sf0.001"), "match_rows")
    counts = refresh.rebuild_marts(spark, _tables(spark, data_root, raw.limit(0)), warehouse=_fresh())
    assert {r["rows"] for r in counts.collect()} == {0}


def test_upsert_completes_a_run_that_stopped_at_a_mart(spark, data_root, monkeypatch):
    tables, wh = _tables(spark, data_root), _fresh()
    last = refresh.MART_TABLES[-1]
    with monkeypatch.context() as patched:
        patched.setitem(refresh._BUILD, last, _failing(refresh._BUILD[last]))
        with pytest.raises(Exception, match="stopped"):
            refresh.upsert_mart_slices(spark, tables, warehouse=wh)
    assert current_version(spark, feeds._store(spark, tables, wh) + "/sliced/manifest") is None
    refresh.upsert_mart_slices(spark, tables, warehouse=wh)
    for name, stored, rebuilt in _stored_marts(spark, tables, wh):
        assert stored and stored == rebuilt, name


def test_second_run_digests_replaced_slices_alone(spark, data_root, monkeypatch):
    tables, wh = _tables(spark, data_root), _fresh()
    digest, read = refresh.fingerprint, []

    def noted(rows):
        read.append(rows.count())
        return digest(rows)

    monkeypatch.setattr(refresh, "fingerprint", noted)
    refresh.upsert_mart_slices(spark, tables, 20270107, warehouse=wh)
    refresh.upsert_mart_slices(spark, tables, 20270109, warehouse=wh)
    merged = refresh.merge_run_into_history(spark, tables, 20270109, warehouse=wh)
    assert 0 < read[1] <= merged.where("season = '2627'").count() < read[0]
    for name, stored, rebuilt in _stored_marts(spark, tables, wh):
        assert stored and stored == rebuilt, name


def test_merge_follows_match_rows_and_empties_slices(spark, data_root):
    raw = read_input(spark, os.path.join(data_root, "sf0.001"), "match_rows")
    lines = read_input(spark, os.path.join(data_root, "sf0.001"), "feed_lines")
    files = read_input(spark, os.path.join(data_root, "sf0.001"), "feed_files")
    run = files.where("run_id = 20270109 and status = 'ok' and league_code != 'RAL'")
    file_id, code = run.orderBy("file_id").select("file_id", "league_code").first()
    cut = lines.where((F.col("file_id") != file_id) | (F.col("line_no") == 1))
    tables, wh = _tables(spark, data_root, raw.where("season < '2000'"), cut), _fresh()
    first = refresh.merge_run_into_history(spark, tables, warehouse=wh).count()
    raw.where("season >= '2000'").write.mode("append").parquet(f"{tables}/match_rows.parquet")
    refresh.upsert_mart_slices(spark, tables, warehouse=wh)
    merged = refresh.merge_run_into_history(spark, tables, warehouse=wh)
    assert merged.count() > first
    assert merged.where((F.col("season") == "2627") & (F.col("league_code") == code)).count() == 0
    for name, stored, rebuilt in _stored_marts(spark, tables, wh):
        assert stored == rebuilt, name


def test_similar_paths_have_their_own_stores(spark):
    ending = "/x" * 60
    paths = ["/data/a/b", "/data/a-b", "/one" + ending, "/two" + ending]
    assert len({feeds._store(spark, path, "/wh") for path in paths}) == 4


def test_snapshots_have_their_own_headers(spark, data_root):
    tables, wh = _tables(spark, data_root), _fresh()
    feeds.write_snapshot(spark, tables, warehouse=wh)
    for run_id in (20270107, 20270108):
        path = current_version(spark, f"{feeds._store(spark, tables, wh)}/snapshots/run_id={run_id}")
        header = set(spark.read.option("header", True).csv(path).columns)
        assert header == set(feeds.ingest_feeds(spark, tables, run_id).columns) - {"run_id", "file_id", "line_no"}


def test_run_without_files_keeps_its_snapshot_and_reports_none(spark, data_root):
    tables, wh = _tables(spark, data_root), _fresh()
    feeds.write_snapshot(spark, tables, warehouse=wh)
    snapshot = f"{feeds._store(spark, tables, wh)}/snapshots/run_id=20270109"
    before = current_version(spark, snapshot)
    files = read_input(spark, os.path.join(data_root, "sf0.001"), "feed_files")
    lost = F.when(F.col("run_id") == 20270109, "timeout").otherwise(F.col("status"))
    files.withColumn("status", lost).write.mode("overwrite").parquet(f"{tables}/feed_files.parquet")
    written = dict(feeds.write_snapshot(spark, tables, warehouse=wh).collect())
    assert written[20270109] == 0 and written[20270107] > 0
    assert current_version(spark, snapshot) == before


def test_marts_carry_the_given_time(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    as_of = datetime(2027, 2, 3, 4, 5, tzinfo=timezone.utc)
    for job in (matches.team_form, matches.top_scorers, matches.league_standings):
        stamps = job(spark, tables, as_of).select(F.unix_timestamp("calculated_at")).distinct().collect()
        assert [r[0] for r in stamps] == [int(as_of.timestamp())]


def test_season_is_filtered_before_ranking(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    league = read_input(spark, tables, "leagues").orderBy("league_code").first()["league_name"]
    data = MatchData.load(spark, tables)
    want = reports.standings_table(data.standings, "2526", [league])
    assert normalise(dashboard.standings_table(spark, tables, "2526", [league]).collect()) == normalise(want.collect())
    want = reports.mart_kpis(data.standings, data.scorers, "2526", [league])
    assert normalise(dashboard.mart_kpis(spark, tables, "2526", [league]).collect()) == normalise(want.collect())
    want = reports.top_scoring_teams(data.scorers, "2526", [league])
    assert normalise(dashboard.top_scoring_teams(spark, tables, "2526", [league]).collect()) == normalise(want.collect())
