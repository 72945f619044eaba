"""Near-duplicate vectors by cross-polytope hashing.

A vector's hash is the axis, with its sign, that lies closest to it after a random
rotation; signs and fast Hadamard transforms make up for a random rotation. Several such
hashes name a bucket, and vectors also go to the buckets they would be in if close
decisions had fallen otherwise. Vectors that share a bucket are compared exactly, which
connects them into groups; links are then counted within each group, every pair once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.components import connected_components
from touchline.llm.store import stored

LEAST_COSINE = 0.9
#: Sets of buckets; a pair is found if it shares a bucket of any of them.
TABLES = 3
#: Axes that each hash considers for a vector, the closest first.
AXES = 4
MOST_HASHES = 8
#: Most vectors of one bucket that a task compares with as many others; larger buckets are dealt into blocks.
BLOCK = 1000
#: What tells groups apart: bucket or connected group, vector length, and the two blocks that meet.
GROUP = ["group", "length", "p", "q"]


def usable(vector: str) -> Column:
    """Whether a vector has a direction: not null, no null or non-finite component, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def hashes_for(vectors: int, length: int) -> int:
    """So many hashes that a vector shares few buckets by chance, one in 32 at most."""
    axes = 2 * _padded(length)
    for hashes in range(2, MOST_HASHES):
        if 32 * vectors * probes_for(hashes) <= axes**hashes:
            return hashes
    return MOST_HASHES


def probes_for(hashes: int) -> int:
    """Buckets of each table that a vector goes to; more hashes need more of them for the same recall."""
    return 2 ** (hashes + 1)


def _padded(length: int) -> int:
    return 1 << max(length - 1, 1).bit_length()


@lru_cache
def _signs(length: int, hashes: int) -> np.ndarray:
    return np.random.default_rng(length).choice([-1.0, 1.0], size=(TABLES, hashes, 3, length))


def _rotate(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Rows turned by three rounds of random signs and a fast Hadamard transform, unscaled."""
    x = x.T.copy()
    for sign in signs:
        x *= sign[:, None]
        half = 1
        while half < len(x):
            pairs = x.reshape(-1, 2, half, x.shape[1])
            low, high = pairs[:, 0], pairs[:, 1]
            low += high
            high *= -2
            high += low
            half *= 2
    return x.T.copy()


def _least(values: np.ndarray, n: int) -> np.ndarray:
    """Positions of the n least values of each row, in order."""
    if n < values.shape[1]:
        some = np.argpartition(values, n - 1, 1)[:, :n]
        return np.take_along_axis(some, np.argsort(np.take_along_axis(values, some, 1), 1), 1)
    return np.argsort(values, 1)


def bucket_keys(vectors: np.ndarray, hashes: int) -> np.ndarray:
    """Keys of all buckets that each vector goes to, a row for each vector.

    Only sums and products of single components are used, so a vector has the same
    keys whatever other vectors are hashed along with it.
    """
    length = _padded(vectors.shape[1])
    probes = min(probes_for(hashes), min(AXES, length) ** hashes)
    found = np.empty((len(vectors), TABLES * probes), np.int64)
    for start in range(0, len(vectors), 1024):
        some = vectors[start : start + 1024]
        x = np.zeros((len(some), length))
        x[:, : some.shape[1]] = some / np.abs(some).max(1, keepdims=True)
        for table, signs in enumerate(_signs(length, hashes)):
            key = np.full((len(x), 1), table, np.int64)
            loss = np.zeros((len(x), 1))
            for three in signs:
                turned = _rotate(x, three)
                size = np.abs(turned)
                axes = _least(-size, min(AXES, length))
                sizes = np.take_along_axis(size, axes, 1)
                axes = 2 * axes + (np.take_along_axis(turned, axes, 1) < 0)
                key = (key[:, :, None] * (2 * length) + axes[:, None]).reshape(len(x), -1)
                loss = (loss[:, :, None] + (sizes[:, :1] - sizes)[:, None] ** 2).reshape(len(x), -1)
                if key.shape[1] > probes:
                    best = _least(loss, probes)
                    key, loss = np.take_along_axis(key, best, 1), np.take_along_axis(loss, best, 1)
            found[start : start + len(x), table * probes : (table + 1) * probes] = key
    return found


def _matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as a matrix of doubles."""
    flat = pa.chunked_array([vectors] if isinstance(vectors, pa.Array) else vectors.chunks).combine_chunks()
    return np.asarray(flat.flatten(), np.float64).reshape(len(flat), -1)


def _buckets(distinct: DataFrame, hashes: int) -> DataFrame:
    """(node, group) for every bucket that a vector goes to."""

    def run(batches):
        for batch in batches:
            nodes, vectors = batch.column(0), batch.column(1)
            lengths = np.asarray(vectors.value_lengths())
            for length in np.unique(lengths):
                some = pa.array(lengths == length)
                keys = bucket_keys(_matrix(vectors.filter(some)), hashes)
                own = np.repeat(np.asarray(nodes.filter(some)), keys.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(keys.ravel())], ["node", "group"])

    return distinct.select("node", "vector").mapInArrow(run, "node long, group long")


def _unit(vectors: np.ndarray) -> np.ndarray:
    unit = vectors / np.abs(vectors).max(1, keepdims=True)
    return unit / np.sqrt((unit * unit).sum(1, keepdims=True))


def connect(vectors: np.ndarray, least: float) -> np.ndarray:
    """For each vector the position of one that links lead to, the same for all that are connected."""
    unit, roots = _unit(vectors), np.arange(len(vectors))
    rest, frontier = roots, []
    while len(rest):
        if not frontier:
            frontier, rest = [rest[0]], rest[1:]
        one = frontier.pop()
        near = unit[rest] @ unit[one] >= least
        roots[rest[near]] = roots[one]
        frontier.extend(rest[near])
        rest = rest[~near]
    return roots


def count_links(vectors: np.ndarray, copies: np.ndarray, least: float, blocks: np.ndarray | None = None) -> np.ndarray:
    """How many vectors, copies counted, each one links to; with `blocks`, only those of other blocks."""
    unit = _unit(vectors)
    linked = unit @ unit.T >= least
    np.fill_diagonal(linked, False)
    if blocks is not None:
        linked &= blocks[:, None] != blocks
    return linked @ copies


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each group, from batches sorted by the columns in GROUP."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([rest, rows]).combine_chunks() if rest is not None else rows
        of = np.stack([np.asarray(rows[name]) for name in GROUP])
        starts = [0, *(np.flatnonzero((of[:, 1:] != of[:, :-1]).any(0)) + 1).tolist()]
        for start, end in pairwise(starts):
            yield rows.slice(start, end - start)
        rest = rows.slice(starts[-1])
    if rest is not None:
        yield rest


def _in_groups(members: DataFrame, vectors: DataFrame, found: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """(node, found) for the vectors of each group that have company: what `found` gives for all of a group.

    `members` has (group, node). Groups of more than BLOCK vectors are dealt into blocks
    that meet pair by pair; `found` sees two blocks at a time.
    """
    shared = members.groupBy("group").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / F.lit(BLOCK))
    met = (
        members.join(shared, "group")
        .withColumn("own", F.pmod(F.xxhash64("node"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .join(vectors, "node")
        .withColumns({"length": F.size("vector"), "p": F.least("own", "other"), "q": F.greatest("own", "other")})
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches):
            if len(rows) > 1:
                of = pa.array(found(rows), pa.int64())
                yield pa.RecordBatch.from_arrays([rows["node"].combine_chunks(), of], ["node", "found"])

    sorted_rows = met.repartition(*GROUP).sortWithinPartitions(*GROUP)
    return sorted_rows.select(*GROUP, "own", "node", "copies", "vector").mapInArrow(run, "node long, found long")


def near_vectors(
    rows: DataFrame, id_column: str = "vec_id", vector: str = "embedding", least_cosine: float = LEAST_COSINE
) -> DataFrame:
    """(id, n_links, component) of every row: vectors it links to, and the least id that links lead to.

    Vectors link at a cosine of `least_cosine` or more, computed in double precision. Pairs
    right at 0.9 are found in 97 of 100 cases or more, closer ones almost always. Vectors
    that are null, all zero or hold null or non-finite components link with nothing, nor do
    vectors of different length. Equal vectors and repeated rows link with each other. Null
    ids never name a component that has another id. Other columns are not read.
    """
    rows = rows.select(F.col(id_column).alias("id"), F.col(vector).alias("vector"))
    rows = rows.withColumn("vector", F.when(usable("vector"), F.col("vector")))
    groups = rows.where("vector is not null").groupBy("vector")
    distinct = groups.agg(F.count("*").alias("copies"), F.min("id").alias("least_id"))
    distinct = stored(distinct.withColumn("node", F.monotonically_increasing_id()), "vectors")
    size = distinct.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("length")).first()
    hashes = hashes_for(size.n, size.length or 1)

    def connected(group: pa.Table) -> np.ndarray:
        return np.asarray(group["node"])[connect(_matrix(group["vector"]), least_cosine)]

    def counted(group: pa.Table) -> np.ndarray:
        blocks = np.asarray(group["own"]) if group["p"][0] != group["q"][0] else None
        return count_links(_matrix(group["vector"]), np.asarray(group["copies"]), least_cosine, blocks)

    pairs = _in_groups(_buckets(distinct, hashes), distinct, connected).where("node != found")
    groups = connected_components(pairs.select(F.col("node").alias("a"), F.col("found").alias("b")))
    groups = stored(groups, "vector-groups")
    links = _in_groups(groups.withColumnRenamed("component", "group"), distinct, counted)
    links = links.groupBy("node").agg(F.sum("found").alias("links"))
    members = distinct.join(links, "node").join(groups.select("node", "component"), "node")
    names = members.groupBy("component").agg(F.min("least_id").alias("name"))
    named = members.join(names, "component").select("node", "links", "name")
    # only vectors with company need to be told
    several = distinct.join(named, "node", "left").where("copies > 1 or links is not null")
    prints = [F.xxhash64(F.lit(seed), "vector").alias(f"print_{seed}") for seed in range(2)]
    told = several.select(
        *prints,
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("name", "least_id").alias("component"),
    )
    marked = rows.select("id", *[F.when(F.col("vector").isNotNull(), p).alias(f"print_{n}") for n, p in enumerate(prints)])
    return marked.join(told, ["print_0", "print_1"], "left").select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component"),
    )
