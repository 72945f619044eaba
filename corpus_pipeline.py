"""From raw documents to a training mix: filter, deduplicate, decontaminate, redact, mix.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame that is written before
the next stage reads it. Stages tell rows apart by two hashes of all their columns, so null
and repeated ids do no harm; repeated rows share their fate, but for the mix. An empty table
gives an empty one, and columns beyond those of `documents` are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.decontaminate import find_benchmark_passages
from touchline.llm.mixing import mix_sources, word_count
from touchline.llm.quality import score_quality
from touchline.llm.queries import held_out_quality, source_weights
from touchline.llm.secret_scan import redact_secrets
from touchline.llm.simhash import near_duplicates
from touchline.llm.store import row_key, stored
from touchline.plans.inputs import read_input

_KEY = "_row_key"


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn(_KEY, row_key(docs))


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; empty ones have a score like any other."""
    keyed = _keyed(docs)
    labels = read_input(spark, tables_dir, "labels").where(~held_out_quality())
    labels = keyed.select("doc_id", _KEY).join(labels.select("doc_id", "quality"), "doc_id").select(_KEY, "quality")
    rejected = score_quality(keyed, labels, _KEY).where("predicted = 0").select(_KEY).distinct()
    return keyed.join(rejected, _KEY, "left_anti").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates; repeated rows are such a group, as are all empty texts."""
    keyed = _keyed(docs)
    groups = near_duplicates(keyed, _KEY)
    chosen = groups.where(F.col(_KEY) == F.col("component")).select(_KEY).distinct()
    return keyed.join(chosen, _KEY, "left_semi").dropDuplicates([_KEY]).select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of benchmark items; null and empty texts hold none."""
    keyed = _keyed(docs)
    found = find_benchmark_passages(keyed, read_input(spark, tables_dir, "benchmark"), _KEY)
    return keyed.join(found.select(_KEY).distinct(), _KEY, "left_anti").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with credentials replaced by a mark and n_chars counted anew (null for null texts)."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mix: a row for each copy of a document, numbered in `copy`.

    `size` (words), `source_size` and `target` are added too; columns of these names are
    replaced. Null and empty texts have no words and are copied at random; each of several
    repeated rows has copies of its own.
    """
    mixed = mix_sources(docs.withColumn("size", word_count("text")), source_weights(docs))
    return mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("copies")


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secrets", hide_secrets),
    ("source mix", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table `documents`."""
    docs = read_input(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "stage")
    return docs
