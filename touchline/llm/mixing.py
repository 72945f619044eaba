"""A training mix in which each source has its share of words.

A source's share makes a number of copies for each of its documents, mostly a fraction.
Pivotal rounding settles the fractions: of two documents, one randomly gives words to
the other until one of them is whole, so expected copies hold and the source's words do
not change. Bounded groups settle on their own, and what each leaves over meets the
leftovers of other groups, up a tree, until one document of each source remains. Only
keys and sizes are settled; documents get their copies in one join at the end.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.store import row_key, stored

#: Documents that are settled together.
GROUP = 2000
#: Repeated rows that are numbered in one go.
_REPEATS = 1000
#: Copies of a document that the mix may hold.
MOST_COPIES = 2


def word_count(text: str) -> F.Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_words(sizes: Mapping[str | None, int], weights: Mapping[str | None, float], words: float) -> dict:
    """Words for each source, by weight; none gets over MOST_COPIES times its size, others share what it can't take."""
    target = dict.fromkeys(sizes, 0.0)
    free, left = {s for s in sizes if sizes[s] and weights[s] > 0}, words
    while free:
        unit = left / sum(weights[s] for s in free)
        full = {s for s in free if weights[s] * unit >= MOST_COPIES * sizes[s]}
        for source in full or free:
            target[source] = float(MOST_COPIES * sizes[source]) if full else weights[source] * unit
            left -= target[source]
        free = free - full if full else set()
    return target


def settle(size: np.ndarray, fraction: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Round fractions to 0 or 1 but for one at most, keeping the sum of size * fraction."""
    out = fraction.tolist()
    size, chance = size.tolist(), chance.tolist()
    open_at = -1
    for i in range(len(out)):
        if not 0 < out[i] < 1:
            continue
        if open_at < 0:
            open_at = i
            continue
        j, a, b = open_at, out[open_at], out[i]
        gain = min((1 - a) * size[j], b * size[i])
        loss = min(a * size[j], (1 - b) * size[i])
        if chance[i] * (gain + loss) < loss:
            full = (1 - a) * size[j] <= b * size[i]
            out[j], out[i] = (1.0, b - gain / size[i]) if full else (a + gain / size[j], 0.0)
        else:
            empty = a * size[j] <= (1 - b) * size[i]
            out[j], out[i] = (0.0, b + loss / size[i]) if empty else (a - loss / size[j], 1.0)
        open_at = next((k for k in (j, i) if 0 < out[k] < 1), -1)
    return np.array(out)


def close(size: np.ndarray, fraction: np.ndarray) -> np.ndarray:
    """Round the last open fraction, and flip settled ones whose words make up for it, large ones first."""
    out = fraction.copy()
    for i in np.flatnonzero((fraction > 0) & (fraction < 1)):
        out[i] = np.round(fraction[i])
        over = (out[i] - fraction[i]) * size[i]
        for k in np.argsort(-size, kind="stable"):
            if k != i and 0 < size[k] < 2 * abs(over) and out[k] == (over > 0):
                out[k] = 1 - out[k]
                over += size[k] if out[k] else -size[k]
    return out


def _settle_group(table: pa.Table, last: bool) -> pa.Table:
    size, fraction, chance = (table.column(c).to_numpy() for c in ("size", "fraction", "chance"))
    # large documents first, so that the last one open is small; chance orders equal ones, however rows arrive
    order = np.lexsort((chance, -size))
    rounded = settle(size[order], fraction[order], chance[order])
    settled = np.empty(len(order))
    settled[order] = close(size[order], rounded) if last else rounded
    at = table.schema.get_field_index("fraction")
    return table.set_column(at, table.schema.field(at), pa.array(settled))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    share: float = 1.5,
    source: str = "source",
    size: str = "size",
    seed: int = 1,
) -> DataFrame:
    """`docs` with `source_size`, `target` and `copies` (0 to MOST_COPIES) of every row.

    The mix holds `share` times the words of all rows, split over the sources (null is one)
    by weight as in share_words. Expected copies are equal within a source, and its words
    end within one document of its target, mostly a small one. `size` holds each row's words; rows
    without any get copies at random. Equal input gives equal copies. Columns of the
    added names are replaced. Repeated rows stay repeated, and each has copies of its own. `weights` names every source, so there are few of them.
    """
    spark = docs.sparkSession
    docs = docs.drop("source_size", "target", "copies")
    sizes = docs.groupBy(source).agg(F.sum(size).alias("words"), F.count("*").alias("n")).collect()
    words = {r[source]: r.words or 0 for r in sizes}
    target = share_words(words, weights, share * sum(words.values()))
    # groups are numbered within a source; dividing by GROUP names the group one level up
    plan = [(s, words[s], target[s], target[s] / max(words[s], 1), -(-n // GROUP)) for s, _, n in sizes]
    source_type = docs.schema[source].dataType.simpleString()
    plan = spark.createDataFrame(plan, f"name {source_type}, source_size long, target double, rate double, groups long")
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), row_key(docs).alias("key"))
    words_in = F.greatest(F.coalesce(F.col("doc")[size], F.lit(0)), F.lit(0)).cast("double")
    counted = keyed.groupBy("key", F.col("doc")[source].alias("source"), words_in.alias("size")).agg(F.count("*").alias("n"))
    # repeated rows are numbered in two steps, as one list of all of them might not fit into a row
    numbered = counted.withColumn("from", F.explode(F.sequence(F.lit(1).cast("long"), "n", F.lit(_REPEATS).cast("long"))))
    numbered = numbered.withColumn("i", F.explode(F.sequence("from", F.least("n", F.col("from") + _REPEATS - 1))))
    rows = numbered.withColumn("draw", F.xxhash64(F.lit(seed), "key", "i"))
    chance = F.shiftrightunsigned("draw", 11) / F.lit(float(1 << 53))
    fraction = F.col("rate") - F.floor("rate")
    rows = rows.join(F.broadcast(plan), rows.source.eqNullSafe(plan.name)).select(
        "key",
        "source",
        "size",
        "source_size",
        "target",
        F.floor("rate").cast("int").alias("copies"),
        chance.alias("chance"),
        F.when(F.col("size") > 0, fraction).otherwise((chance < fraction).cast("double")).alias("fraction"),
        F.pmod(F.xxhash64("draw"), "groups").alias("group"),
    )
    is_open = (F.col("fraction") > 0) & (F.col("fraction") < 1)
    groups = max((-(-r.n // GROUP) for r in sizes), default=0)
    done = []
    while groups:
        last = groups == 1
        level = rows.groupBy("source", "group").applyInArrow(lambda table: _settle_group(table, last), rows.schema)
        level = stored(level, "mix")
        done.append(level if last else level.where(~is_open))
        rows = level.where(is_open).withColumn("group", F.floor(F.col("group") / GROUP))
        groups = 0 if last else -(-groups // GROUP)
    mixed = done[0] if done else rows
    for level in done[1:]:
        mixed = mixed.union(level)
    copies = F.col("copies") + F.col("fraction").cast("int")
    mixed = mixed.select("key", "source_size", "target", copies.alias("copies"))
    return keyed.dropDuplicates(["key"]).join(mixed, "key").select("doc.*", "source_size", "target", "copies")
