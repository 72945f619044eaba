"""League feeds: fetch attempts, received files and their lines, parsed by header name.

Feeds are CSV files whose headers drift (columns missing, reordered or added, a
byte-order mark, CR line ends). Each data line is split once with Spark's CSV
parser and every field is then looked up by its header name, so files with
different headers align by name and never by position. Empty fields are null.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions import utc_text

BOM = "﻿"
CORE_COLUMNS = ["Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "FTR"]
TAG_COLUMNS = ["season", "league", "league_code", "extracted_at"]
# a comma outside double quotes (the rest of the line holds an even number of quotes)
_COMMA_OUTSIDE_QUOTES = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_QUOTED = r'"(?:[^"]|"")*"'


def received_files(feed_files: DataFrame, run_id: int | None = None) -> DataFrame:
    """Files that arrived (status ok), one per (run, path): the latest successful attempt."""
    ok = feed_files.where(F.col("status") == "ok")
    if run_id is not None:
        ok = ok.where(F.col("run_id") == run_id)
    latest = Window.partitionBy("run_id", "path").orderBy(F.col("fetched_at").desc(), F.col("file_id").desc())
    return (
        ok.withColumn("_n", F.row_number().over(latest))
        .where(F.col("_n") == 1)
        .select("file_id", "run_id", "season", "league_code", "path", "fetched_at")
    )


def file_lines(feed_lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of the given files, one per (file_id, line_no), without a trailing CR."""
    lines = feed_lines.dropDuplicates(["file_id", "line_no"]).join(files.select("file_id"), "file_id", "left_semi")
    return lines.select(
        "file_id",
        "line_no",
        F.regexp_replace("text", "\r$", "").alias("line"),
        F.col("text").endswith("\r").alias("cr"),
    )


def split_csv_header(line: Column) -> Column:
    """Header names of a CSV line, unquoted, in file order."""
    raw = F.split(line, _COMMA_OUTSIDE_QUOTES, -1)
    return F.transform(raw, lambda x: F.regexp_replace(F.regexp_replace(x, r'^"(.*)"$', "$1"), '""', '"'))


def field_count(line: Column) -> Column:
    """Number of CSV fields on a line (commas outside quotes, plus one)."""
    return F.size(F.split(F.regexp_replace(line, _QUOTED, ""), ",", -1))


def file_headers(lines: DataFrame) -> DataFrame:
    """Per file: header names (BOM removed) and whether the header had a BOM."""
    first = lines.where(F.col("line_no") == 1)
    clean = F.regexp_replace("line", "^" + BOM, "")
    return first.select(
        "file_id", split_csv_header(clean).alias("header"), F.col("line").startswith(BOM).alias("has_bom")
    )


@dataclass
class ParsedFeeds:
    """Data lines of received files with their header, fields and tags, plus the column order."""

    lines: DataFrame
    headers: DataFrame
    columns: list[str]


def header_columns(headers: DataFrame) -> list[str]:
    """All header names, ordered by first appearance (file id, then position).

    Only the distinct names reach the driver: they become the table's schema.
    """
    pos = headers.select("file_id", F.posexplode("header").alias("pos", "name"))
    first = pos.groupBy("name").agg(F.min(F.struct("file_id", "pos")).alias("_first"))
    return [r["name"] for r in first.orderBy("_first").collect()]


def parse_feeds(
    feed_files: DataFrame, feed_lines: DataFrame, leagues: DataFrame, run_id: int | None = None
) -> ParsedFeeds:
    """Split every data line of the received files and attach header and tags."""
    spark: SparkSession = feed_files.sparkSession
    files = received_files(feed_files, run_id)
    lines = file_lines(feed_lines, files)
    headers = file_headers(lines)
    columns = header_columns(headers)
    # names may repeat within a header, so the longest one sets the number of fields
    width = (headers.agg(F.max(F.size("header"))).first()[0] or 1) + 1
    schema = ", ".join(f"c{i} string" for i in range(width))
    parsed = F.from_csv(F.col("line"), schema, {"escape": '"', "mode": "PERMISSIVE"})
    names = leagues.select("league_code", F.col("league_name").alias("league"))
    data = (
        lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
        .join(headers, "file_id", "inner")
        .join(files, "file_id", "inner")
        .join(names, "league_code", "left")
        .select(
            "run_id",
            "file_id",
            "line_no",
            "path",
            "line",
            "header",
            field_count(F.col("line")).alias("field_count"),
            parsed.alias("_csv"),
            "season",
            "league",
            "league_code",
            utc_text("fetched_at", spark).alias("extracted_at"),
        )
    )
    # the parser runs once per line; the array of its fields is built in a second step
    data = data.withColumn("fields", F.array(*[F.col("_csv")[f"c{i}"] for i in range(width)])).drop("_csv")
    return ParsedFeeds(data, headers.join(files, "file_id", "inner"), columns)


def field(name: str) -> Column:
    """The value of header column `name` on a parsed line; null when absent or empty."""
    value = F.get(F.col("fields"), F.array_position(F.col("header"), F.lit(name)).cast("int") - 1)
    return F.when(value != "", value)


def ingest_rows(parsed: ParsedFeeds) -> DataFrame:
    """One row per data line: run, file, line, every feed column by name, then the tags."""
    # where each column stands is worked out once per file, not once per line
    places = parsed.headers.select(
        F.col("file_id").alias("_file"),
        *[F.array_position("header", F.lit(c)).cast("int").alias(f"_place_{n}") for n, c in enumerate(parsed.columns)],
    )

    def value(n: int) -> Column:
        found = F.get("fields", F.col(f"_place_{n}") - 1)
        return F.when(found != "", found)

    lines = parsed.lines.join(places, F.col("file_id") == F.col("_file"))
    columns = [value(n).alias(c) for n, c in enumerate(parsed.columns)]
    return lines.select("run_id", "file_id", "line_no", *columns, *TAG_COLUMNS)


def run_columns(parsed: ParsedFeeds) -> dict[int, list[str]]:
    """The feed columns that each run's own files have, in order; only distinct names reach the driver."""
    found = parsed.headers.select("run_id", F.explode("header").alias("name")).distinct().collect()
    order = {name: n for n, name in enumerate(parsed.columns)}
    runs: dict[int, list[str]] = {}
    for run_id, name in sorted(found, key=lambda r: order[r["name"]]):
        runs.setdefault(run_id, []).append(name)
    return runs


def ingest_feeds(
    feed_files: DataFrame, feed_lines: DataFrame, leagues: DataFrame, run_id: int | None = None
) -> DataFrame:
    """Combined rows of every received feed of a run (or of all runs), aligned by name."""
    return ingest_rows(parse_feeds(feed_files, feed_lines, leagues, run_id))


def feed_fetch_report(feed_files: DataFrame) -> DataFrame:
    """Per (run, path): attempts, whether it arrived, the last status, and run totals.

    A run's totals are one row per run (a day), small enough to broadcast.
    """
    last = F.max_by(F.struct("status", "http_status"), F.struct("fetched_at", "file_id"))
    per_path = feed_files.groupBy("run_id", "path").agg(
        F.first("league_code").alias("league_code"),
        F.count(F.lit(1)).alias("attempts"),
        F.bool_or(F.col("status") == "ok").alias("received"),
        last.alias("_last"),
    )
    per_run = per_path.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("run_feeds"), F.count_if("received").alias("run_received")
    )
    return per_path.join(F.broadcast(per_run), "run_id").select(
        "run_id",
        "path",
        "league_code",
        "attempts",
        "received",
        F.col("_last.status").alias("last_status"),
        F.col("_last.http_status").alias("last_http_status"),
        "run_feeds",
        "run_received",
        (F.col("run_received") == 0).alias("all_missing"),
    )


def header_drift_report(feed_files: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Per received file: header, BOM, CR line ends, missing core columns, changed order."""
    files = feed_files.where(F.col("status") == "ok").select("file_id", "run_id", "path")
    lines = file_lines(feed_lines, files)
    per_file = lines.groupBy("file_id").agg(
        F.bool_or("cr").alias("crlf"),
        F.count_if((F.col("line_no") > 1) & (F.col("line") != "")).alias("data_lines"),
    )
    heads = file_headers(lines)
    core = F.array(*[F.lit(c) for c in CORE_COLUMNS])
    present_in_file_order = F.array_distinct(F.filter("header", lambda h: F.array_contains(core, h)))
    present_in_core_order = F.filter(core, lambda c: F.array_contains(F.col("header"), c))
    return (
        files.join(heads, "file_id", "left")
        .join(per_file, "file_id", "left")
        .select(
            "run_id",
            "file_id",
            "path",
            "header",
            F.size("header").cast("int").alias("n_columns"),
            F.coalesce("has_bom", F.lit(False)).alias("has_bom"),
            F.coalesce("crlf", F.lit(False)).alias("crlf"),
            F.filter(core, lambda c: ~F.array_contains(F.col("header"), c)).alias("missing"),
            (present_in_file_order != present_in_core_order).alias("order_changed"),
            F.coalesce("data_lines", F.lit(0)).cast("long").alias("data_lines"),
        )
    )


def feed_row_issues(parsed: ParsedFeeds) -> DataFrame:
    """Data lines that would break loading: wrong field count, all empty, or a missing team."""
    lines = parsed.lines
    all_empty = F.regexp_replace(F.regexp_replace("line", '""', ""), ",", "") == ""
    issues = F.array(
        F.when(F.col("field_count") != F.size("header"), F.lit("field_count")),
        F.when(all_empty, F.lit("all_empty")),
        F.when(field("HomeTeam").isNull() | field("AwayTeam").isNull(), F.lit("null_team")),
    )
    return lines.select(
        "run_id", "file_id", "line_no", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue"),
        F.col("line").alias("text"),
    )


def validate_feeds(feed_files: DataFrame, parsed: ParsedFeeds) -> DataFrame:
    """The raw gate per run: rows exist, team and date columns exist, no team is null.

    A column exists in a run's snapshot when any received file's header names it;
    rows of files lacking a team column count as null teams.
    """
    runs = feed_files.select("run_id").distinct()
    has = parsed.headers.groupBy("run_id").agg(
        *[F.bool_or(F.array_contains("header", c)).alias(f"_has_{c}") for c in ("HomeTeam", "AwayTeam", "Date")]
    )
    rows = parsed.lines.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(field("HomeTeam").isNull() | field("AwayTeam").isNull()).alias("_null_teams"),
    )
    t = runs.join(has, "run_id", "left").join(rows, "run_id", "left")
    has_home = F.coalesce("_has_HomeTeam", F.lit(False))
    has_away = F.coalesce("_has_AwayTeam", F.lit(False))
    checks = [
        ("row_count", F.coalesce(F.col("_rows"), F.lit(0)) > 0),
        ("has_home_team", has_home),
        ("has_away_team", has_away),
        ("has_date", F.coalesce("_has_Date", F.lit(False))),
        ("no_null_teams", has_home & has_away & (F.coalesce(F.col("_null_teams"), F.lit(0)) == 0)),
    ]
    stacked = F.array(
        *[
            F.struct(F.lit(i + 1).alias("check_order"), F.lit(name).alias("check_name"), cond.alias("passed"))
            for i, (name, cond) in enumerate(checks)
        ]
    )
    run_passed = reduce(and_, [cond for _, cond in checks])
    return t.select("run_id", run_passed.alias("run_passed"), F.inline(stacked)).select(
        "run_id", F.col("check_order").cast("int"), "check_name", "passed", "run_passed"
    )


def feed_changes_between_runs(parsed: ParsedFeeds) -> DataFrame:
    """Matches added, removed or changed in each received file against the same path's
    latest earlier received file. A match is its (Date, HomeTeam, AwayTeam) texts; when a
    file repeats one, its last line counts.

    Lines without both teams are dropped only at the end: a filter on parsed fields
    would be pushed down next to the parser and make Spark parse every line again.
    Rows with a null team never match across files, so dropping them last is exact.
    """
    ident = ["date", "home_team", "away_team"]
    rows = parsed.lines.select(
        "run_id",
        "file_id",
        "path",
        "line_no",
        field("Date").alias("date"),
        field("HomeTeam").alias("home_team"),
        field("AwayTeam").alias("away_team"),
        field("FTHG").alias("fthg"),
        field("FTAG").alias("ftag"),
        field("FTR").alias("ftr"),
    )
    last = rows.groupBy("file_id", *ident).agg(
        F.max_by(F.struct("fthg", "ftag", "ftr"), "line_no").alias("v")
    )
    files = parsed.headers.select("file_id", "run_id", "path")
    order = Window.partitionBy("path").orderBy("run_id")
    pairs = files.select(
        "path",
        "run_id",
        "file_id",
        F.lag("run_id").over(order).alias("prev_run_id"),
        F.lag("file_id").over(order).alias("prev_file_id"),
    ).where(F.col("prev_file_id").isNotNull())
    new = last.join(pairs.select("path", "run_id", "prev_run_id", "file_id"), "file_id").select(
        "path", "run_id", "prev_run_id", *ident, F.col("v").alias("new")
    )
    old = last.join(
        pairs.select("path", "run_id", "prev_run_id", F.col("prev_file_id").alias("file_id")), "file_id"
    ).select(*[F.col(k).alias("o_" + k) for k in ["path", "run_id", "prev_run_id", *ident]], F.col("v").alias("old"))
    keys = ["path", "run_id", "prev_run_id", "home_team", "away_team"]
    cond = [F.col(k) == F.col("o_" + k) for k in keys] + [F.col("date").eqNullSafe(F.col("o_date"))]
    both = new.join(old, cond, "full_outer").select(
        *[F.coalesce(F.col(k), F.col("o_" + k)).alias(k) for k in ["path", "run_id", "prev_run_id", *ident]],
        "old",
        "new",
    )

    def same_goals(a: Column, b: Column) -> Column:
        na, nb = a.try_cast("double"), b.try_cast("double")
        return F.when(na.isNotNull() & nb.isNotNull(), na == nb).otherwise(a.eqNullSafe(b))

    changed = ~(
        same_goals(F.col("old.fthg"), F.col("new.fthg"))
        & same_goals(F.col("old.ftag"), F.col("new.ftag"))
        & F.col("old.ftr").eqNullSafe(F.col("new.ftr"))
    )
    change = (
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(changed, "changed")
    )
    return both.select(
        "path",
        "run_id",
        "prev_run_id",
        "date",
        "home_team",
        "away_team",
        change.alias("change"),
        F.col("old.fthg").alias("old_fthg"),
        F.col("old.ftag").alias("old_ftag"),
        F.col("old.ftr").alias("old_ftr"),
        F.col("new.fthg").alias("new_fthg"),
        F.col("new.ftag").alias("new_ftag"),
        F.col("new.ftr").alias("new_ftr"),
    ).where(F.col("change").isNotNull() & F.col("home_team").isNotNull() & F.col("away_team").isNotNull())
