"""A quality classifier on statistics of whole texts.

Random Fourier features approximate a Gaussian kernel over the statistics. Their normal
equations are sums over rows, so each partition adds up its own and the driver solves
one small ridge system. Isotonic regression on labelled rows kept apart turns the ridge
output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.store import stored
from touchline.llm.words import BITS_AS_BYTES, hash_ranges, lane_sums, split_words, text_slices

FEATURES = 256
#: Kernel width in standard deviations of the statistics, and the ridge added for each labelled row.
WIDTH = 4.0
RIDGE = 1e-5
#: A text is good from this score on.
THRESHOLD = 0.7
_STATISTICS = 13

_KINDS = np.zeros(256, np.uint8)
for _bit, _bytes in enumerate(
    (
        range(65, 91),
        range(97, 123),
        range(48, 58),
        b"#*$%&|<>@^_=+\\/{}[]~",
        b".,;:",
        b"!?",
        range(0xC0, 256),
        b" ",
    )
):
    _KINDS[list(_bytes)] |= 1 << _bit


def text_statistics(texts: pa.Array) -> np.ndarray:
    """A row of _STATISTICS numbers for each text of a slice; zeros for texts without words."""
    words = split_words(texts, lower=False)
    first, size = words.first, len(texts)
    n = np.diff(first)
    counts = lane_sums(BITS_AS_BYTES[_KINDS[words.data]], np.append(words.start, len(words.data))[first])
    upper, lower, digits, symbols, stops, shouts, accents, _ = counts.T
    length = words.end - words.start
    text = np.repeat(np.arange(size), n)
    hashes = hash_ranges(words.data, words.start, words.end)
    key = hashes ^ (text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, example, times = np.unique(key, return_index=True, return_counts=True)
    most = np.zeros(size, np.int64)
    np.maximum.at(most, text[example], times)
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    per_word = np.maximum(n, 1)
    chars = np.maximum(np.bincount(text, length, size), 1)
    letters = np.maximum(upper + lower, 1)
    return np.column_stack(
        [
            np.log1p(n),
            chars / per_word,
            upper / letters,
            digits / chars,
            np.sqrt(symbols / chars),
            stops / per_word,
            np.sqrt(shouts / per_word),
            accents / chars,
            np.bincount(text[example], minlength=size) / per_word**0.8,
            np.sqrt(np.bincount(text, again, size) / per_word),
            most / per_word,
            np.bincount(text, length == 1, size) / per_word,
            np.bincount(text, length > 12, size) / per_word,
        ]
    ) * (n > 0)[:, None]


class Classifier:
    """Standardised statistics, their Fourier features, ridge weights and calibration points."""

    def __init__(self, mean: np.ndarray, deviation: np.ndarray):
        random = np.random.default_rng(1)
        self.mean, self.deviation = mean, np.where(deviation > 1e-9, deviation, 1)
        self.waves = random.normal(0, 1 / WIDTH, (len(mean), FEATURES))
        self.phase = random.uniform(0, 2 * np.pi, FEATURES)
        self.weights = np.zeros(FEATURES + 1)
        self.points = (np.array([0.0]), np.array([1.0]))

    def features(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.mean) / self.deviation, -6, 6)
        waves = np.cos(scaled @ self.waves + self.phase) * np.sqrt(2 / FEATURES)
        return np.column_stack([waves, np.ones(len(waves))])

    def ridge(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(self.features(statistics) @ self.weights, -1, 2)

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.ridge(statistics), *self.points)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row: the sum of all rows' vectors."""
    total = 0
    for batch in batches:
        if batch.num_rows:
            total = total + _matrix(batch.column(0)).sum(axis=0)
    if not isinstance(total, int):
        yield pa.RecordBatch.from_arrays([pa.array([total])], ["sums"])


def isotonic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the best non-decreasing fit of y over rising x: pooled means at the pools' centres."""
    pools: list[list[float]] = []
    for row in zip(weight.tolist(), (x * weight).tolist(), (y * weight).tolist()):
        pools.append(list(row))
        while len(pools) > 1 and pools[-2][2] * pools[-1][0] >= pools[-1][2] * pools[-2][0]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    w, wx, wy = np.array(pools).T
    return wx / w, wy / w


def train_classifier(examples: DataFrame) -> Classifier:
    """Fit on `examples` (statistics: array<double>, label: 0 or 1, calibrate: boolean), all of them.

    Without rows of both labels on either side, every text scores (ones + 1) / (rows + 1).
    """
    parts = [F.avg(F.col("statistics")[i]).alias(f"m{i}") for i in range(_STATISTICS)]
    parts += [F.stddev_pop(F.col("statistics")[i]).alias(f"d{i}") for i in range(_STATISTICS)]
    sides = examples.groupBy("calibrate").agg(F.count("*").alias("n"), F.sum("label").alias("ones")).collect()
    n, ones = sum(r.n for r in sides), sum(r.ones for r in sides)
    if len(sides) < 2 or any(r.ones in (0, r.n) for r in sides):
        model = Classifier(np.zeros(_STATISTICS), np.ones(_STATISTICS))
        model.points = (np.array([0.0]), np.array([(ones + 1) / (n + 1)]))
        return model
    moments = np.array(examples.agg(*parts).first(), float)
    model = Classifier(moments[:_STATISTICS], moments[_STATISTICS:])

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = model.features(_matrix(batch.column(0))), batch.column(1).to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array([np.concatenate([(x.T @ x).ravel(), x.T @ y])])], ["sums"])

    taught = examples.where(~F.col("calibrate")).select("statistics", "label")
    sums = taught.mapInArrow(lambda batches: _sum(equations(batches)), "sums array<double>")
    sums = np.sum([r.sums for r in sums.repartition(16).mapInArrow(_sum, "sums array<double>").collect()], axis=0)
    size = FEATURES + 1
    left = sums[: size * size].reshape(size, size)
    model.weights = np.linalg.solve(left + RIDGE * left[-1, -1] * np.eye(size), sums[size * size :])

    def ridge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.round(model.ridge(_matrix(batch.column(0))), 3)
            yield pa.RecordBatch.from_arrays([pa.array(values), batch.column(1)], ["x", "label"])

    kept_apart = examples.where("calibrate").select("statistics", "label").mapInArrow(ridge, "x double, label double")
    # at most 3,001 values of x
    steps = kept_apart.groupBy("x").agg(F.avg("label").alias("y"), F.count("*").alias("n")).orderBy("x").toPandas()
    model.points = isotonic(*(steps[c].to_numpy(float) for c in ("x", "y", "n")))
    return model


def score_quality(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", label: str = "quality"
) -> DataFrame:
    """(id, score, predicted) of every row: how likely a label of 1 is, and whether that reaches THRESHOLD.

    The model sees nothing but statistics of whole texts. `labels` holds ids and 0 or 1;
    rows with a null or another label, or an id that `docs` lacks, teach nothing. Null
    texts count as empty; repeated rows stay repeated.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in text_slices(batch.column(1)):
                values = text_statistics(part).ravel()
                lists = pa.ListArray.from_arrays(np.arange(0, len(values) + 1, _STATISTICS, dtype=np.int32), values)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(part)), lists], ["id", "statistics"])

    schema = rows.select("id", F.lit(None).cast("array<double>").alias("statistics")).schema
    described = stored(rows.mapInArrow(run, schema), "text-statistics")
    marked = labels.select(F.col(id_column).alias("id"), F.col(label).cast("double").alias("label"))
    examples = described.join(marked.where("label in (0, 1)"), "id").select(
        "statistics", "label", (F.pmod(F.xxhash64("id"), F.lit(4)) == 0).alias("calibrate")
    )
    model = train_classifier(stored(examples, "labelled-statistics"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = pa.array(model.score(_matrix(batch.column(1))))
                yield pa.RecordBatch.from_arrays([batch.column(0), scores], ["id", "score"])

    scored = described.mapInArrow(judge, described.select("id", F.lit(0.0).alias("score")).schema)
    return scored.select(
        F.col("id").alias(id_column), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
