"""Jobs that apply the corpus operators to whole tables in a folder.

Each takes (spark, tables_dir) and reads <tables_dir>/<table>.parquet.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.chat import summarise_chats
from touchline.llm.decontaminate import find_benchmark_passages
from touchline.llm.embedding_copies import near_vectors
from touchline.llm.hard_negatives import hard_negatives
from touchline.llm.language_model import score_texts
from touchline.llm.licences import find_licences
from touchline.llm.mixing import mix_sources, word_count
from touchline.llm.prefix_trie import prefix_trie
from touchline.llm.quality import score_quality
from touchline.llm.secret_scan import KINDS, find_secrets
from touchline.llm.simhash import near_duplicates
from touchline.llm.token_quality import judge_texts
from touchline.llm.url_filter import Rule, filter_urls
from touchline.plans.inputs import read_input

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def in_fold(id_column: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to a fold by its id's CRC-32; false for null ids."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % folds == fold, F.lit(False))


def held_out_quality(id_column: str = "doc_id") -> Column:
    """Rows whose quality labels are never learned."""
    return in_fold(id_column, 4, 2)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out for measuring it."""
    labels = read_input(spark, tables_dir, "labels").where(~held_out_quality())
    scored = score_quality(read_input(spark, tables_dir, "documents"), labels)
    return scored.select("doc_id", held_out_quality().alias("held_out"), "score", "predicted")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the items."""
    return find_benchmark_passages(
        read_input(spark, tables_dir, "documents"), read_input(spark, tables_dir, "benchmark")
    )


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """What the chat template keeps of each conversation, read back from its formatted text."""
    return summarise_chats(conversations)


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence wording in documents."""
    return find_licences(read_input(spark, tables_dir, "documents"))


def source_weights(docs: DataFrame) -> dict[str | None, float]:
    """Weights 5, 2, 1 and again, over the sources by code point, null last."""
    sources = sorted((r.source for r in docs.select("source").distinct().collect()), key=lambda s: (s is None, s or ""))
    return dict(zip(sources, cycle((5, 2, 1))))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    docs = read_input(spark, tables_dir, "documents")
    sized = docs.select("doc_id", "source", word_count("text").alias("size"))
    mixed = mix_sources(sized, source_weights(docs))
    taken = F.col("copies") * F.col("size")
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "source")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in documents: counts and a digest of plain ones, and all with those in decoded layers."""
    found = find_secrets(read_input(spark, tables_dir, "documents"))

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(joined("plain"), 256).alias("base_sha256"),
        joined("spans").alias("spans"),
    )


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a model of all but a seventh of them."""
    held_out = in_fold("doc_id", 7, 2)
    scored = score_texts(read_input(spark, tables_dir, "documents"), ~held_out)
    return scored.withColumn("train", ~F.col("train")).withColumnRenamed("train", "held_out")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near-duplicates of every document."""
    found = near_duplicates(read_input(spark, tables_dir, "documents"))
    print_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", print_hex.alias("fingerprint"), F.col("component").alias("component_id"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    return filter_urls(read_input(spark, tables_dir, "pages"), URL_RULES)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, line and tokeniser measures of every document, and whether it passes the quality rules."""
    judged = judge_texts(read_input(spark, tables_dir, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "n_tokens", "n_byte_tokens", "entropy")


def vector_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every fiftieth vector and each of its closest vectors of the same label."""
    return hard_negatives(vectors, F.col("vec_id") % 50 == 0)


def vector_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of near-duplicates of every vector; one vector of each group is kept."""
    found = near_vectors(read_input(spark, tables_dir, "embeddings"))
    kept = F.col("vec_id") == F.col("component")
    return found.select("vec_id", "n_links", F.col("component").alias("component_id"), kept.alias("kept"))


def conversation_prefixes(conversations: DataFrame) -> DataFrame:
    """Every sequence of turns that conversations (conv_id, turns) begin with, and what sharing it saves."""
    return prefix_trie(conversations)
