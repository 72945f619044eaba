"""Hard negatives by the threshold algorithm over sorted lists of components.

Rows are dealt into blocks, and each block keeps a list of its rows for every dimension,
sorted by that component. For an anchor the lists are read from the end that its sign
favours, all at the same pace. Rows met are scored in full; a row not met yet scores at
most what the components read last add up to, so once that threshold is below the worst
row wanted, the block holds no better one. Every anchor meets every block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.store import stored

#: A component x is scored as floor(SCALE * x).
SCALE = 256
#: Scaled components are held within this, so that no score leaves the range of a long.
MOST = 2.0**24
#: Most rows and most anchors that meet in one task.
BLOCK = 16_384
#: The part of each list that is read first; each further step reads four times as far.
FIRST_STEP = 1 / 64


class SortedLists:
    """A block of vectors with a sorted list of rows for every dimension."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.order = np.argsort(vectors, 0, kind="stable").T.copy()

    def search(self, anchor: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> np.ndarray:
        """Scores of all rows that can be among the k best of a window; -inf for others.

        `allowed` marks the rows that may be found. Windows hold scores from `low` to `high`.
        All rows that score as much as the k-th best of a window are kept.
        """
        n = len(self.vectors)
        scores = np.full(n, -np.inf)
        met = np.zeros(n, bool)
        dims = np.flatnonzero(anchor)
        weights = anchor[dims]
        down = weights > 0
        start, step = 0, max(1, int(n * FIRST_STEP))
        while start < n:
            end = min(n, start + step)
            met[self.order[dims[down], n - end : n - start]] = True
            met[self.order[dims[~down], start:end]] = True
            new = np.flatnonzero(met & (scores == -np.inf) & allowed)
            scores[new] = self.vectors[new] @ anchor
            last = self.order[dims, np.where(down, n - end, end - 1)]
            threshold = self.vectors[last, dims] @ weights
            if threshold < high.max() and all(threshold < self._worst(scores, *w, k) for w in zip(low, high)):
                break
            start, step = end, 4 * step
        else:
            if not len(dims):
                scores[allowed] = 0.0
        return scores

    @staticmethod
    def _worst(scores: np.ndarray, low: float, high: float, k: int) -> float:
        inside = scores[(scores >= low) & (scores <= high)]
        return np.partition(inside, -k)[-k] if len(inside) >= k else low


def best_in_windows(scores: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> list[np.ndarray]:
    """For each window the positions of its k best scores, ties by smaller id."""
    found = []
    for least, most in zip(low, high):
        inside = np.flatnonzero((scores >= least) & (scores <= most) & (scores > -np.inf))
        if len(inside) > k:
            inside = inside[scores[inside] >= np.partition(scores[inside], -k)[-k]]
        found.append(inside[np.lexsort((ids[inside], -scores[inside]))][:k])
    return found


def _matrix(vectors: pa.ChunkedArray, length: int) -> np.ndarray:
    """Scaled vectors as rows, shorter ones filled up with zeros."""
    flat = vectors.combine_chunks()
    lengths = np.asarray(flat.value_lengths())
    found = np.zeros((len(flat), length))
    found[np.arange(length) < lengths[:, None]] = np.asarray(flat.flatten(), np.float64)
    return np.clip(np.floor(found * SCALE), -MOST, MOST)


def _search_block(length: int, k: int, alike: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Finds for all anchors of a task the k best rows of its block in each of their windows."""

    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64),) * 5]
        if len(rows) and len(anchors):
            lists = SortedLists(_matrix(rows["vector"], length))
            at, ids, labels = (np.asarray(rows[name]) for name in ("row", "id", "label"))
            wanted = zip(
                np.asarray(anchors["row"]), np.asarray(anchors["label"]), _matrix(anchors["vector"], length),
                anchors["low"].to_pylist(), anchors["high"].to_pylist(),
            )
            for row, label, vector, low, high in wanted:
                low, high = np.array(low, float), np.array(high, float)
                allowed = ((labels == label) & (at != row)) if alike else labels != label
                scores = lists.search(vector, allowed, low, high, k)
                for place, best in enumerate(best_in_windows(scores, ids, low, high, k)):
                    if len(best):
                        same = np.full(len(best), row), np.full(len(best), place)
                        found.append((*same, at[best], ids[best], scores[best].astype(np.int64)))
        columns = [pa.array(np.concatenate(c), pa.int64()) for c in zip(*found)]
        return pa.table(columns, ["anchor", "place", "row", "id", "score"])

    return run


def _best(rows: DataFrame, anchors: DataFrame, length: int, k: int, alike: bool, blocks: int, parts: int) -> DataFrame:
    """(anchor, place, id, score, rank): the k best rows for each anchor (row, id, label, vector, low, high) and window."""

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")

    left = rows.withColumn("block", dealt(blocks)).withColumn("part", every(parts)).groupBy("block", "part")
    right = anchors.withColumn("part", dealt(parts)).withColumn("block", every(blocks)).groupBy("block", "part")
    schema = "anchor long, place long, row long, id long, score long"
    found = left.cogroup(right).applyInArrow(_search_block(length, k, alike), schema)
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    id_column: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
    positives: int = 5,
    negatives: int = 3,
    least_pct: int = 50,
    most_pct: int = 95,
) -> DataFrame:
    """Rows of another label that score nearly as high for an anchor as one of its positives.

    A row's score is its inner product with the anchor, both scaled to integers. An
    anchor's positives are the best other rows of its label; a positive's negatives are
    the best rows of other labels that score from `least_pct` to `most_pct` percent of
    the positive. Ties go by smaller id (an integer). Returns (anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score), rank from 1.

    Rows with a null id, label or vector or any null or non-finite component take no part.
    Repeated rows count each; shorter vectors are filled up with zeros, and scaled
    components beyond 2^24 count as that. Without anchors or rows the result is empty.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.col(id_column).isNotNull() & F.col(label).isNotNull() & finite
    chosen = rows.where(whole).select(
        F.col(id_column).cast("long").alias("id"),
        F.xxhash64(label).alias("label"),
        F.col(vector).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    # row numbers tell repeated rows apart, and stay the same once stored
    chosen = stored(chosen.withColumn("row", F.monotonically_increasing_id()), "scored-vectors")
    size = chosen.agg(
        F.count("*").alias("rows"), F.count_if("is_anchor").alias("anchors"), F.max(F.size("vector")).alias("length")
    ).first()
    split = {"length": size.length or 0, "blocks": -(-size.rows // BLOCK) or 1, "parts": -(-size.anchors // BLOCK) or 1}

    anchors = chosen.where("is_anchor").select(*[F.col(c).alias(c) for c in ("row", "id", "label", "vector")])
    chosen = chosen.drop("is_anchor")
    everything = anchors.withColumns({"low": F.array(F.lit(-(2**62))), "high": F.array(F.lit(2**62))})
    alike = _best(chosen, everything, k=positives, alike=True, **split)
    alike = stored(alike.select("anchor", "rank", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    score = F.col("positive_score")
    window = F.struct("rank", F.ceil(score * least_pct / 100).alias("low"), F.floor(score * most_pct / 100).alias("high"))
    windows = alike.groupBy("anchor").agg(F.array_sort(F.collect_list(window)).alias("windows"))
    asking = anchors.join(windows, F.col("row") == F.col("anchor")).select(*anchors.columns, "windows.low", "windows.high")
    other = _best(chosen, asking, k=negatives, alike=False, **split)

    names = anchors.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id"))
    places = alike.withColumn("place", F.col("rank") - 1).drop("rank")
    return other.join(places, ["anchor", "place"]).join(names, "anchor").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
