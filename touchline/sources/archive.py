"""A folder tree of league CSV files: <run>/<season>/<league code>.csv, or .../<league code>/<page>.csv.

Received feeds are kept there as the files they were, and any such tree loads into one raw
match table. Headers drift, so every value is placed by its header name.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyarrow import fs
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from touchline.sources.feeds import BOM, field_count, received_files, split_csv_header

# texts that stand for a missing value
MISSING = ["", "NA", "N/A", "NaN", "null"]
_PLACE = r"/(\d+)/((\w+)/([^/]+?)(?:/[^/]+)?\.csv)$"


def write_files(feed_files: DataFrame, feed_lines: DataFrame, folder: str) -> None:
    """Write every received feed as the file <folder>/<run_id>/<path>.

    A task streams the lines of one file after another. Each file appears under its name only
    once complete, and a repeated task writes the same file again.
    """
    files = received_files(feed_files).select("file_id", "run_id", "path")
    lines = (
        feed_lines.dropDuplicates(["file_id", "line_no"])
        .join(files, "file_id")
        .repartition("file_id")
        .sortWithinPartitions("file_id", "line_no")
    )

    def write(rows: Iterator[Row]) -> None:
        store, root = fs.FileSystem.from_uri(folder)
        name, out = None, None
        for row in rows:
            target = f"{root}/{row.run_id}/{row.path}"
            if target != name:
                if out is not None:
                    out.close()
                    store.move(name + ".part", name)
                store.create_dir(target.rsplit("/", 1)[0])
                name, out = target, store.open_output_stream(target + ".part")
            out.write((row.text + "\n").encode())
        if out is not None:
            out.close()
            store.move(name + ".part", name)

    lines.select("run_id", "path", "text").foreachPartition(write)


def _files(spark: SparkSession):
    return spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv")


def column_names(header: Column) -> Column:
    """Header names in lower case, '>' and '<' spelt out and other marks as '_'."""

    def plain(name: Column) -> Column:
        spelt = F.replace(F.replace(F.lower(name), F.lit(">"), F.lit("_over_")), F.lit("<"), F.lit("_under_"))
        return F.regexp_replace(spelt, "[^0-9a-z_]", "_")

    return F.transform(header, plain)


def read_headers(spark: SparkSession, folder: str) -> DataFrame:
    """(file, header): the names on the first line of every file that is not blank."""
    lines = _files(spark).text(folder).select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_line"),
    )
    first = lines.where(F.trim("value") != "").groupBy("file").agg(F.min_by("value", F.struct("_block", "_line")).alias("_first"))
    return first.select("file", column_names(split_csv_header(F.regexp_replace("_first", f"^{BOM}|\r$", ""))).alias("header"))


def read_archive(
    spark: SparkSession, folder: str, leagues: DataFrame, columns: Sequence[str], extracted_at: str
) -> tuple[DataFrame, DataFrame]:
    """Rows of all files, tagged by their place in the tree, and the files that were skipped.

    A file with a line of more fields than its header is skipped whole; shorter lines end in
    nulls. `columns` are the raw table's columns; those that a file lacks are null.
    """
    headers = read_headers(spark, folder)
    # a separator and a quote that no feed holds: each line stays one text, and headers are left out
    whole = _files(spark).option("header", True).option("sep", "\u0001").option("quote", "").option("escape", "")
    lines = whole.schema("text string").csv(folder).select("text", F.col("_metadata.file_path").alias("file"))
    too_long = field_count(F.col("text")) > F.size("header")
    skipped = lines.join(headers, "file").where(too_long).groupBy("file").agg(F.count(F.lit(1)).alias("long_lines"))

    width = headers.agg(F.max(F.size("header"))).first()[0] or 1
    schema = ", ".join(f"c{i} string" for i in range(width))
    place = [F.regexp_extract("file", _PLACE, i) for i in range(1, 5)]
    tags = {
        "run_id": place[0].cast("long"),
        "path": place[1],
        "season": place[2],
        "league_code": place[3],
        "extracted_at": F.lit(extracted_at),
    }
    data = [c for c in columns if c not in (*tags, "league")]
    # where each column stands is worked out once per file
    at = F.array(*[F.array_position("header", F.lit(c)).cast("int") - 1 for c in data])
    kept = headers.join(skipped, "file", "left_anti").select("file", at.alias("_at"), *[v.alias(k) for k, v in tags.items()])
    names = leagues.select("league_code", F.col("league_name").alias("league"))
    parsed = (
        lines.join(kept.join(names, "league_code", "left"), "file")
        .withColumn("_csv", F.from_csv("text", schema, {"escape": '"', "mode": "PERMISSIVE"}))
        .withColumn("_fields", F.array(*[F.col(f"_csv.c{i}") for i in range(width)]))
    )

    def value(i: int) -> Column:
        text = F.get("_fields", F.col("_at")[i])
        return F.when(~text.isin(*MISSING), text)

    values = {c: value(i) for i, c in enumerate(data)}
    return parsed.select("run_id", "path", *[values.get(c, F.col(c)).alias(c) for c in columns]), skipped
