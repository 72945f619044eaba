"""Benchmark passages in documents, found by spaced seeds that tolerate replaced words.

A spaced seed hashes a few words around ignored positions, so a passage in which every
fourth or fifth word was replaced still shares seeds with its original. A bitmap of
fixed size tells most documents apart in one pass; only places where it answers join
the benchmark's seeds, and only those places' words are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.store import stored
from touchline.llm.words import PUNCTUATION_TOO, hash_ranges, split_words, text_slices

#: Positions that count, of up to nine words; the others may differ. Wherever the WINDOW - EQUAL
#: replaced words of a window are, one of these fits between them.
MASKS = ((0, 1, 2, 4, 5), (0, 1, 3, 7, 8), (0, 1, 4, 6, 7), (0, 1, 3, 4, 5))
#: A passage matches where, of so many words in a row, so many are equal.
WINDOW = 12
EQUAL = 9
#: 8 MB of bits; with more than some ten million seeds it lets more places through, and stays right.
BITMAP_BITS = 26

_FACTORS = (2 * np.random.default_rng(2).integers(1, 2**62, (len(MASKS), len(MASKS[0]))) + 1).astype(np.uint64)


def seeds(hashes: np.ndarray, first: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each mask the positions where it fits into a text, and the seeds there."""
    room = np.repeat(first[1:], np.diff(first)) - np.arange(len(hashes))
    out = []
    for mask, factors in zip(MASKS, _FACTORS):
        at = np.flatnonzero(room > mask[-1])
        mixed = np.zeros(len(at), np.uint64)
        for offset, factor in zip(mask, factors):
            mixed += hashes[at + offset] * factor
        mixed ^= mixed >> np.uint64(32)
        out.append((at, mixed * factors[0]))
    return out


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, PUNCTUATION_TOO)
    return hash_ranges(words.data, words.start, words.end), words.first


_PLACES = "words array<long>, seeds array<long>, at array<int>"


def _places(batches: Iterator[pa.RecordBatch], bitmap: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Rows (id, text) to their places with seeds: the words around, the seeds and where they start.

    Without a bitmap the whole text is one place.
    """
    for batch in batches:
        which, words, found, starts = [], [], [], []
        for offset, part in text_slices(batch.column(1)):
            hashes, first = _word_hashes(part)
            hits = seeds(hashes, first)
            if bitmap is not None:
                hits = [(at[ok], seed[ok]) for at, seed in hits for ok in [_in_bitmap(bitmap, seed)]]
            at, seed = (np.concatenate(x) for x in zip(*hits))
            order = np.argsort(at, kind="stable")
            at, seed = at[order], seed[order].view(np.int64)
            text = np.searchsorted(first, at, "right") - 1
            apart = np.diff(text) != 0
            if bitmap is not None:
                apart |= np.diff(at) > WINDOW
            cuts = [0, *(np.flatnonzero(apart) + 1).tolist(), len(at)] if len(at) else [0]
            for a, b in zip(cuts, cuts[1:]):
                t = text[a]
                low, high = first[t], first[t + 1]
                if bitmap is not None:
                    low, high = max(low, at[a] - WINDOW), min(high, at[b - 1] + 2 * WINDOW)
                which.append(offset + t)
                words.append(hashes[low:high].view(np.int64))
                found.append(seed[a:b])
                starts.append((at[a:b] - low).astype(np.int32))
        columns = [
            batch.column(0).take(pa.array(which, pa.int64())),
            pa.array(words, pa.list_(pa.int64())),
            pa.array(found, pa.list_(pa.int64())),
            pa.array(starts, pa.list_(pa.int32())),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["id", "words", "seeds", "at"])


def _in_bitmap(bitmap: np.ndarray, seed: np.ndarray) -> np.ndarray:
    bit = seed >> np.uint64(64 - BITMAP_BITS)
    return (bitmap[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) > 0


def _bitmap(found: DataFrame) -> np.ndarray:
    """The seeds' leading bits as one bitmap; the driver gets a row for each of its words at most."""
    bit = F.shiftrightunsigned("seed", 64 - BITMAP_BITS)
    words = found.groupBy(F.shiftright(bit, 6).alias("i")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, int(shiftrightunsigned(seed, {64 - BITMAP_BITS}) & 63))")).alias("bits")
    )
    rows = words.toPandas()
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.uint64)
    bitmap[rows["i"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return bitmap


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lay an item over a place as their common seed says; keep the most equal words of any window."""
    for batch in batches:
        place, item = batch.column("words"), batch.column("item_words")
        most = []
        for a, b, shift in zip(place, item, batch.column("shift").to_pylist()):
            a, b = a.values.to_numpy(), b.values.to_numpy()
            a, b = a[max(shift, 0) :], b[max(-shift, 0) :]
            n = min(len(a), len(b))
            total = np.concatenate([[0], np.cumsum(a[:n] == b[:n])])
            width = min(WINDOW, n)
            most.append(int((total[width:] - total[: n + 1 - width]).max()))
        columns = [batch.column("id"), batch.column("item_id"), pa.array(most, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["id", "item_id", "equal_words"])


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    item_id_column: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """(id, item_id, equal_words): documents that hold a passage of a benchmark item.

    They share at least EQUAL of WINDOW words in a row at the same distances; case and
    ASCII punctuation do not count. Items of fewer than EQUAL words cannot be told from
    chance and match nothing. Null and empty texts hold nothing; repeated rows give the
    pair once; rows with a null id give pairs with a null id.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id_column).alias("id"), F.col(item_text).alias("text")).distinct()
    id_type = items.schema["id"].dataType.simpleString()
    items = items.mapInArrow(lambda batches: _places(batches, None), f"id {id_type}, {_PLACES}")
    items = stored(items.withColumn("item", F.monotonically_increasing_id()), "benchmark-items")
    item_seeds = items.select(
        "item", F.explode(F.arrays_zip(F.col("seeds").alias("seed"), F.col("at").alias("at"))).alias("s")
    ).select("item", "s.seed", F.col("s.at").alias("item_at"))
    bitmap = spark.sparkContext.broadcast(_bitmap(item_seeds))

    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    places = rows.mapInArrow(lambda batches: _places(batches, bitmap.value), f"id {id_type}, {_PLACES}")
    places = stored(places.withColumn("place", F.monotonically_increasing_id()), "benchmark-places")
    hits = places.select("place", F.explode(F.arrays_zip("seeds", "at")).alias("s"))
    hits = hits.select("place", F.col("s.seeds").alias("seed"), F.col("s.at").alias("at"))
    pairs = hits.join(item_seeds, "seed").select("place", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    laid = pairs.join(places.select("place", "id", "words"), "place").join(
        items.select("item", F.col("id").alias("item_id"), F.col("words").alias("item_words")), "item"
    )
    laid = laid.select("id", "item_id", "words", "item_words", "shift")
    made = laid.select("id", "item_id").withColumn("equal_words", F.lit(0).cast("long")).schema
    return (
        laid.mapInArrow(_compare, made)
        .where(F.col("equal_words") >= EQUAL)
        .groupBy(F.col("id").alias(id_column), "item_id")
        .agg(F.max("equal_words").alias("equal_words"))
    )
