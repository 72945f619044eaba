"""Published tables that readers see whole: versioned folders committed by a marker.

A table is a folder of versions. A job writes each new version into its own
folder, and Spark's commit writes the ``_SUCCESS`` marker only once every file is
in place; readers take the newest version that has the marker, so they see the
old rows or the new rows, never a mix, and a failed write leaves the previous
version as the current one. Tables that belong together share one version folder and
one marker, so they are replaced all at once. Sliced tables add a manifest, published
the same way, that names the version of each slice (for example of each season and
league), so some slices can be replaced together without rewriting the rest.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

MARKER = "_SUCCESS"
_SLICE = "_slice"
_MANIFEST = "_slice string, source string, version string"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def new_version() -> str:
    """A version name that sorts by creation time and never repeats."""
    return "v-" + datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def _versions(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v-") and fs.exists(status.getPath().suffix("/" + MARKER)):
            found.append(name)
    return sorted(found)


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest committed version of a table, or None before its first write."""
    versions = _versions(spark, root)
    return f"{root}/{versions[-1]}" if versions else None


def publish_table(df: DataFrame, root: str, fmt: str = "parquet", **options) -> str:
    """Write `df` as the table's next version and return its path."""
    path = f"{root}/{new_version()}"
    df.write.format(fmt).options(**options).mode("errorifexists").save(path)
    return path


def read_table(spark: SparkSession, root: str, fmt: str = "parquet", schema: StructType | None = None, **options):
    """The current version of a table, or None when it was never written."""
    path = current_version(spark, root)
    if path is None:
        return None
    reader = spark.read.format(fmt).options(**options)
    return (reader.schema(schema) if schema is not None else reader).load(path)


def publish_together(frames: Mapping[str, DataFrame], root: str) -> dict[str, int]:
    """Write several tables as the next version of all of them, and return their rows, counted while writing.

    The marker comes last: if any table fails, readers keep all the old ones.
    """
    version = f"{root}/{new_version()}"
    counts = {}
    for name, df in frames.items():
        written = Observation()
        df.observe(written, F.count(F.lit(1)).alias("rows")).write.parquet(f"{version}/{name}")
        counts[name] = written.get["rows"]
        fs, marker = _fs(df.sparkSession, f"{version}/{MARKER}")
    if frames:
        fs.create(marker).close()
    return counts


def read_together(spark: SparkSession, root: str, names: Sequence[str]) -> list[DataFrame]:
    """Tables that were published together, all of the current version."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no tables were published in {root}")
    return [spark.read.parquet(f"{version}/{name}") for name in names]


def files_digest(df: DataFrame) -> str:
    """A digest of the names, sizes and times of the files behind a table, found without reading its columns."""
    files = df.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return str(files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first())


def slice_key(keys: Sequence[str]):
    """A hash of a row's slice keys, nulls included."""
    return F.md5(F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("\u0000")) for k in keys]))


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """(_slice, source, version) of every slice of a sliced table; no rows before its first write."""
    manifest = read_table(spark, f"{root}/manifest")
    return spark.createDataFrame([], _MANIFEST) if manifest is None else manifest


def publish_slices(frames: Mapping[str, DataFrame], root: str, keys: Sequence[str], slices: DataFrame) -> None:
    """Replace the slices listed in `slices` by the rows of `frames`, in all of these tables at once.

    `slices` has the key columns and may have `source`, a note on what a slice was made
    of. A listed slice without rows becomes empty; others keep their version. One job for
    each table writes all rows, another the manifest that names each slice's version;
    readers follow the newest complete manifest, so a write that stops midway changes nothing.
    """
    spark = slices.sparkSession
    version = new_version()
    for name, df in frames.items():
        df.withColumn(_SLICE, slice_key(keys)).write.parquet(f"{root}/{name}/version={version}")
    source = F.col("source") if "source" in slices.columns else F.lit(None)
    new = slices.select(slice_key(keys).alias(_SLICE), source.cast("string").alias("source")).distinct()
    kept = read_manifest(spark, root).join(new, _SLICE, "left_anti").select(_SLICE, "source", "version")
    publish_table(kept.unionByName(new.withColumn("version", F.lit(version))).coalesce(1), f"{root}/manifest")


def _live_rows(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame | None:
    """Rows of a sliced table with their slice, from the folders of versions that some slice still has."""
    manifest = read_table(spark, f"{root}/manifest")
    if manifest is None:
        return None
    live = [r["version"] for r in manifest.select("version").distinct().collect()]
    stored = StructType([*schema.fields, StructField(_SLICE, StringType()), StructField("version", StringType())])
    reader = spark.read.schema(stored).option("basePath", f"{root}/{name}")
    rows = reader.parquet(*[f"{root}/{name}/version={version}" for version in live])
    return rows.join(manifest, [_SLICE, "version"], "left_semi").drop("version")


def read_slices(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    """Every slice of the sliced table `name` at its current version."""
    rows = _live_rows(spark, root, name, schema)
    return spark.createDataFrame([], schema) if rows is None else rows.select(*schema.names)


def compact_slices(spark: SparkSession, root: str, schemas: Mapping[str, StructType], most: int = 20) -> None:
    """Once slices are spread over more than `most` versions, write them all anew as one.

    Readers follow the manifest, so they see the same rows before, during and after. Old
    versions stay on disk for those who still read them.
    """
    manifest = read_manifest(spark, root)
    if manifest.select("version").distinct().count() <= most:
        return
    version = new_version()
    for name, schema in schemas.items():
        _live_rows(spark, root, name, schema).write.parquet(f"{root}/{name}/version={version}")
    publish_table(manifest.withColumn("version", F.lit(version)).coalesce(1), f"{root}/manifest")
