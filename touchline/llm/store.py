"""Intermediate tables that outlive the executors that made them, and keys for rows without one."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.session import shared_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Compute `df` once, as Parquet in the shared folder, and return the table read back.

    Later steps read files instead of recomputing lost tasks' inputs. The folder is
    new for every call and goes when the Spark application ends.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


def row_key(df: DataFrame) -> Column:
    """A text that equal rows of `df` share and others don't: two 64-bit hashes of all columns.

    Hashes pass over nulls, so where these are is hashed too.
    """
    nulls = F.concat(F.lit(""), *[F.isnull(F.col(f"`{c}`")).cast("int").cast("string") for c in df.columns])
    columns = [nulls, *[F.col(f"`{c}`") for c in df.columns]]
    return F.concat_ws(":", F.xxhash64(*columns), F.xxhash64(F.lit(1), *columns))
