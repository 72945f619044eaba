"""Where jobs keep durable intermediate data and published tables.

Everything a job writes goes under the shared folder that the cluster names in
``spark.checkpoint.dir``; nothing is written to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_KEY = "spark.touchline.warehouse"


def shared_dir(spark: SparkSession) -> str:
    """The folder for intermediate data that every executor reaches.

    That is spark.checkpoint.dir. A local session without one uses a folder of its warehouse;
    on a cluster that could be a folder of one machine, so the setting is needed there.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # SparkContext appends a per-application folder; its parent is the shared root
        return current.rstrip("/").rsplit("/", 1)[0]
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that every executor reaches")
    own = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(own)
    return own


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure DataFrame.checkpoint() has the shared folder to write to."""
    shared_dir(spark)


def stored(df: DataFrame, name: str, *parts: str) -> DataFrame:
    """`df` written once to a new shared folder, by the columns `parts`, and read back; the folder goes with the application."""
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.partitionBy(*parts).parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


def warehouse(spark: SparkSession) -> str:
    """Root of published tables: spark.touchline.warehouse, else <checkpoint dir>/warehouse."""
    configured = spark.conf.get(WAREHOUSE_KEY, None)
    return configured.rstrip("/") if configured else shared_dir(spark) + "/warehouse"
