"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Two fingerprints within three bits of each other are found through the pigeonring
principle: cut the 64 bits into a ring of eight segments; then from some segment on,
every chain of l segments holds at most l * 3 / 8 of the differing bits. So the first
two segments of that chain are equal and the first five differ in one bit at most,
which makes one half of segments three to five equal as well. Those 28 equal bits are
the join key; the rest of the chain prunes candidates before the full distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.components import connected_components
from touchline.llm.store import stored
from touchline.llm.words import BITS_AS_BYTES, hash_ranges, lane_sums, split_words, text_slices

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Most fingerprints of one key that are compared in one piece; larger keys are compared block by block.
BLOCK = 2000
#: A fingerprint with more than one of so many rows is common; there are fewer such fingerprints than this.
COMMON = 1000
#: (bits from the chain's start, most differing bits among them), for three differing bits on eight segments.
CHAIN = ((40, 1), (56, 2), (64, 3))


def simhash(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Unsigned 64-bit SimHash of each text: a bit is set if over half its shingle hashes set it."""
    words = split_words(texts)
    n = np.diff(words.first)
    last = np.repeat(words.first[1:] - 1, n)
    at = np.arange(len(last))
    whole = (at + shingle_words - 1 <= last) | (at == np.repeat(words.first[:-1], n))
    at, to = at[whole], np.minimum(at + shingle_words - 1, last)[whole]
    hashes = hash_ranges(words.data, words.start[at], words.end[to]).view(np.uint8).reshape(-1, 8)
    shingles = np.where(n > 0, np.maximum(n - shingle_words + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(shingles)])
    counts = np.hstack([lane_sums(BITS_AS_BYTES[hashes[:, byte]], first) for byte in range(8)])
    bits = 2 * counts > shingles[:, None]
    return np.packbits(bits, axis=1, bitorder="little").view("<u8")[:, 0]


def fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The rows of `docs` without their text, and `fingerprint` (long) of the whole lower-cased text.

    Null and wordless texts have fingerprint 0. A column named fingerprint is replaced.
    """
    kept = [c for c in docs.columns if c not in (text, "fingerprint")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(part, shingle_words) for _, part in text_slices(batch.column(len(kept)))]
            if found:
                prints = pa.array(np.concatenate(found).view(np.int64))
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], prints], [*kept, "fingerprint"])

    schema = docs.select(*kept).withColumn("fingerprint", F.lit(0).cast("long")).schema
    return docs.select(*kept, text).mapInArrow(run, schema)


def _chain_keys() -> F.Column:
    """For every start on the ring and either half of segments three to five, the equal bits."""
    keys = []
    for segment in range(8):
        turned = F.col("fingerprint")
        if segment:
            high = F.shiftleft("fingerprint", 64 - 8 * segment)
            turned = F.shiftrightunsigned("fingerprint", 8 * segment).bitwiseOR(high)
        for half in range(2):
            bits = turned.bitwiseAND(F.lit(0xFFFF)).bitwiseOR(
                F.shiftleft(F.shiftrightunsigned(turned, 16 + 12 * half).bitwiseAND(F.lit(0xFFF)), 16)
            )
            keys.append(bits.bitwiseOR(F.lit((2 * segment + half) << 28)))
    return F.array(*keys)


def link_close(prints: np.ndarray, segment: int) -> tuple[list[int], list[int]]:
    """Links that join all fingerprints connected by chains from `segment`: a forest, not all pairs."""
    turn = np.uint64(8 * segment)
    rest = (prints >> turn) | (prints << (np.uint64(64) - turn)) if segment else prints
    left, right, frontier = [], [], []
    while len(rest):
        if not frontier:
            frontier, rest = [rest[0]], rest[1:]
        one = frontier.pop()
        apart = rest ^ one
        near = np.ones(len(rest), bool)
        for bits, most in CHAIN:
            near &= np.bitwise_count(apart & np.uint64((1 << bits) - 1)) <= most
        found = rest[near].tolist()
        left += [int(one)] * len(found)
        right += found
        frontier.extend(rest[near])
        rest = rest[~near]
    back = lambda x: ((x << 8 * segment) | (x >> (64 - 8 * segment))) & (2**64 - 1) if segment else x
    return [back(x) for x in left], [back(x) for x in right]


def _link_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = [], []
        prints = batch.column("prints")
        flat, ends = prints.flatten().to_numpy().view(np.uint64), np.cumsum(prints.value_lengths().to_numpy())
        for key, start, end in zip(batch.column("key").to_pylist(), [0, *ends.tolist()], ends.tolist()):
            left, right = link_close(flat[start:end], key >> 29)
            a += left
            b += right
        ends_of = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (a, b)]
        yield pa.RecordBatch.from_arrays(ends_of, ["a", "b"])


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints lying within MAX_BITS of each other.

    `prints` has one row per distinct fingerprint. A key shared by more than BLOCK
    fingerprints is dealt into blocks that meet pair by pair in tasks of their own.
    """
    keyed = prints.select("fingerprint", F.explode(_chain_keys()).alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / F.lit(BLOCK))
    own = F.pmod(F.xxhash64("fingerprint"), blocks)
    others = F.filter(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda j: (j != F.col("own")) | (blocks == 1))
    groups = (
        keyed.join(shared, "key")
        .withColumn("own", own)
        .withColumn("other", F.explode(others))
        .groupBy("key", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"))
        .agg(F.collect_list("fingerprint").alias("prints"))
    )
    return groups.where(F.size("prints") > 1).select("key", "prints").mapInArrow(_link_groups, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """(id, fingerprint, component) of every row: the component is the least id reachable over links.

    Fingerprints link at MAX_BITS differing bits or fewer. Repeated rows stay repeated;
    null ids are never a component's name unless it has no other. Other columns are not read.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    marked = stored(fingerprints(rows, "text", shingle_words), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("id").alias("least_id"), F.count("*").alias("n")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(distinct.select("fingerprint")))
    linked = groups.join(distinct, groups.node == distinct.fingerprint)
    named = linked.groupBy("component").agg(F.min("least_id").alias("group_id"))
    names = groups.join(named, "component").select(F.col("node").alias("fingerprint"), "group_id")
    names = distinct.join(names, "fingerprint", "left").select(
        "fingerprint", F.coalesce("group_id", "least_id").alias("component"), "n"
    )
    # rows of a common fingerprint would all meet in one task, so these few names go to the rows
    rows_of_common = (distinct.agg(F.sum("n")).first()[0] or 0) / COMMON
    common = F.broadcast(names.where(F.col("n") > rows_of_common))
    others = marked.join(F.broadcast(distinct.where(F.col("n") > rows_of_common)), "fingerprint", "left_anti")
    named = marked.join(common, "fingerprint").union(others.join(names.where(F.col("n") <= rows_of_common), "fingerprint"))
    return named.select(F.col("id").alias(id_column), "fingerprint", "component")
