"""Scores of texts under a smoothed n-gram model kept as weighted backoff automata.

Nothing of the model is left out, however rare, so it grows with the corpus and no task
holds all of it. Texts are dealt into blocks. A block asks for the counts of just the
words and word pairs it holds; ranges of their hashes add up what all blocks saw in
training and answer. With many blocks this goes up a tree: FAN_OUT blocks are added up
first and ask as one, so a block sends no more rows however many others there are. From the answer a block builds its own part of the automaton: a
state is the word read last, an arc a word seen after it, and a failure arc leads to the
state without context at the weight that smoothing leaves over.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.words import hash_ranges, split_words, text_slices

#: Bytes of text in a block, about; one longer text is a block's largest part.
BLOCK_BYTES = 1 << 21
#: How many words' worth of evidence the context-free estimate has in every state.
PRIOR = 100.0
#: Blocks that are added up together, and the most ranges that one of them sends to.
FAN_OUT = 256
END = 0
_PAIR = tuple(np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F))


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words followed by END, and the offsets of the texts in them."""
    words = split_words(texts)
    n = len(words.first) - 1
    first = words.first + np.arange(n + 1)
    out = np.full(first[-1], END, np.uint64)
    inner = np.ones(first[-1], bool)
    inner[first[1:] - 1] = False
    out[inner] = hash_ranges(words.data, words.start, words.end)
    return out, first


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n): how often each token occurs in the column `text`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                tokens = np.concatenate([token_hashes(part)[0] for _, part in text_slices(batch.column(0))])
                word, n = np.unique(tokens, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

    return texts.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Grams(NamedTuple):
    """Words and word pairs of a block: sorted distinct hashes, and which of them each token and its pair are.

    A text's first token forms a pair with END.
    """

    first: np.ndarray
    hashes: np.ndarray
    word: np.ndarray
    pair: np.ndarray

    @classmethod
    def of(cls, texts: pa.ChunkedArray) -> Grams:
        parts = [token_hashes(part) for _, part in text_slices(texts.combine_chunks())]
        tokens = np.concatenate([hashes for hashes, _ in parts])
        first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(at) for _, at in parts]))])
        # every text ends with END, so the token before a text's first one is END too
        pairs = np.roll(tokens, 1) * _PAIR[0] + tokens * _PAIR[1] + _PAIR[2]
        pairs = (pairs ^ (pairs >> np.uint64(32))) * _PAIR[1]
        hashes, which = np.unique(np.concatenate([tokens, pairs]), return_inverse=True)
        return cls(first, hashes, which[: len(tokens)], which[len(tokens) :])


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers as compressed bytes: all leading bytes first, which are mostly zero."""
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, 8).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 8 * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, size).T).view(np.int64)[:, 0]


def _unpack_all(packed: pa.ChunkedArray, sizes: pa.ChunkedArray) -> list[np.ndarray]:
    return [_unpack(one, size) for one, size in zip(packed.to_pylist(), sizes.to_pylist())]


def _cut(hashes: np.ndarray, splits: list[int]) -> np.ndarray:
    """Which part of its range each hash is in, after ranges were split into so many parts, one split after another."""
    within = hashes >> np.uint64(32)
    for parts in splits[:-1]:
        within = within * np.uint64(parts) & np.uint64(0xFFFFFFFF)
    return (within * np.uint64(splits[-1]) >> np.uint64(32)).astype(np.int64)


ASKED = "asker long, range long, size long, steps binary, counts binary"
ANSWERED = "asker long, range long, size long, counts binary"


def _send(asker: int, within: int, hashes: np.ndarray, counts: np.ndarray, splits: list[int]) -> pa.Table:
    """Sorted n-grams of the range `within` and their counts, as a row for each part of that range."""
    parts, at = np.unique(_cut(hashes, splits), return_index=True)
    cuts = np.append(at, len(hashes))
    columns = {
        "asker": pa.array(np.full(len(parts), asker)),
        "range": pa.array(within * splits[-1] + parts),
        "size": pa.array(np.diff(cuts)),
        # sorted hashes lie close together, so their steps are shorter than they are
        "steps": pa.array([_pack(np.diff(hashes[a:b], prepend=np.uint64(0))) for a, b in zip(cuts, cuts[1:])], pa.binary()),
        "counts": pa.array([_pack(counts[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary()),
    }
    return pa.table(columns)


def _ask(block: pa.Table, splits: list[int]) -> pa.Table:
    """The block's n-grams and how often its training texts hold them."""
    grams = Grams.of(block.column("text"))
    train = np.repeat(block.column("train").to_numpy(), np.diff(grams.first))
    seen = np.bincount(np.concatenate([grams.word[train], grams.pair[train]]), minlength=len(grams.hashes))
    return _send(block.column("block")[0].as_py(), 0, grams.hashes, seen, splits)


def _distinct(asked: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-grams of all rows, and which of them each row's are, row after row."""
    hashes = [np.cumsum(steps) for steps in _unpack_all(asked.column("steps"), asked.column("size"))]
    return np.unique(np.concatenate(hashes).view(np.uint64), return_inverse=True)


def _add_up(asked: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    distinct, which = _distinct(asked)
    total = np.zeros(len(distinct), np.int64)
    np.add.at(total, which, np.concatenate(_unpack_all(asked.column("counts"), asked.column("size"))))
    return distinct, which, total


def _reply(asked: pa.Table, counts: np.ndarray) -> pa.Table:
    """Each row's counts, in the order in which it asked."""
    cuts = np.cumsum(asked.column("size").to_numpy())[:-1]
    packed = pa.array([_pack(some) for some in np.split(counts, cuts)], pa.binary())
    return asked.select(["asker", "range", "size"]).append_column("counts", packed)


def _answer(asked: pa.Table) -> pa.Table:
    _, which, total = _add_up(asked)
    return _reply(asked, total[which])


def _ask_as_one(asked: pa.Table, splits: list[int]) -> pa.Table:
    distinct, _, total = _add_up(asked)
    return _send(asked.column("group")[0].as_py(), asked.column("range")[0].as_py(), distinct, total, splits)


def _pass_on(asked: pa.Table, answers: pa.Table) -> pa.Table:
    """Answers to what was asked as one, for each of the rows behind it."""
    answers = answers.sort_by("range")
    total = np.concatenate(_unpack_all(answers.column("counts"), answers.column("size")))
    return _reply(asked, total[_distinct(asked)[1]])


def count_everywhere(asked: DataFrame, askers: int, splits: list[int]) -> DataFrame:
    """Answers (asker, range, size, counts) to rows of ASKED: counts over all askers, which are numbered from 0."""
    if askers <= FAN_OUT:
        return asked.groupBy("range").applyInArrow(_answer, ANSWERED)
    groups = -(-askers // FAN_OUT)
    further = [*splits, min(groups, FAN_OUT)]
    asked = asked.withColumn("group", F.floor(F.col("asker") / FAN_OUT)).groupBy("group", "range")
    joint = asked.applyInArrow(lambda some: _ask_as_one(some, further), ASKED)
    answers = count_everywhere(joint, groups, further).withColumn("within", F.floor(F.col("range") / further[-1]))
    return asked.cogroup(answers.groupBy("asker", "within")).applyInArrow(_pass_on, ANSWERED)


class Automaton(NamedTuple):
    """States are words; log10 weights of arcs to a next word, of failure arcs, and of words without context."""

    arcs: dict[int, float]
    failure: list[float]
    unigram: list[float]

    @classmethod
    def of(cls, grams: Grams, counts: np.ndarray, total: int, distinct: int) -> Automaton:
        """An arc's probability is its share of the state's count, with PRIOR words of the context-free estimate added."""
        unigram = (counts + 1) / (total + distinct + 1)
        before = np.roll(grams.word, 1)
        pair, at = np.unique(grams.pair, return_index=True)
        seen = counts[pair] > 0
        pair, at = pair[seen], at[seen]
        state, word = before[at], grams.word[at]
        weight = np.log10((counts[pair] + PRIOR * unigram[word]) / (counts[state] + PRIOR))
        arcs = dict(zip((state << 32 | word).tolist(), weight.tolist()))
        return cls(arcs, np.log10(PRIOR / (counts + PRIOR)).tolist(), np.log10(unigram).tolist())

    def score(self, words: list[int], state: int) -> float:
        """log10 probability of a text's words, read once from left to right from a state on."""
        arcs, failure, unigram = self
        total = 0.0
        for word in words:
            arc = arcs.get(state << 32 | word)
            total += failure[state] + unigram[word] if arc is None else arc
            state = word
        return total


def _score(block: pa.Table, answers: pa.Table, total: int, distinct: int) -> pa.Table:
    grams = Grams.of(block.column("text"))
    answers = answers.sort_by("range")
    counts = np.concatenate(_unpack_all(answers.column("counts"), answers.column("size")))
    automaton = Automaton.of(grams, counts, total, distinct)
    first, words, end = grams.first, grams.word.tolist(), int(grams.word[-1])
    known = counts[grams.word] > 0
    base = np.array(automaton.unigram)[grams.word]
    return pa.table(
        {
            "id": block.column("id"),
            "train": block.column("train"),
            "n_tokens": pa.array(np.diff(first)),
            "n_known": pa.array(np.add.reduceat(known.astype(np.int64), first[:-1])),
            "base_score": pa.array(np.add.reduceat(base, first[:-1])),
            "score": pa.array([automaton.score(words[a:b], end) for a, b in zip(first.tolist(), first[1:].tolist())]),
        }
    )


def score_texts(docs: DataFrame, train: Column, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, train, n_tokens, n_known, train_tokens, base_score, score) of every row.

    A text is its lower-cased words and a text end. Rows where `train` holds teach the
    model (null counts as false). base_score is the text's log10 probability under
    add-one unigrams, score that under the automaton; n_known counts tokens seen in
    training. Null texts are empty; with no training rows both scores are 0. Words are
    told apart by 64-bit hash. Ids and texts deal rows into blocks; repeated rows stay repeated.
    """
    rows = docs.select(
        F.col(id_column).alias("id"), F.coalesce(train, F.lit(False)).alias("train"), F.col(text).alias("text")
    )
    counts = count_words(rows.where("train"))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1

    rows = rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)))
    splits = [min(blocks, FAN_OUT)]
    asked = rows.groupBy("block").applyInArrow(lambda block: _ask(block, splits), ASKED)
    answers = count_everywhere(asked, blocks, splits)
    id_type = rows.schema["id"].dataType.simpleString()
    scored = rows.groupBy("block").cogroup(answers.groupBy("asker")).applyInArrow(
        lambda block, answer: _score(block, answer, total, distinct),
        f"id {id_type}, train boolean, n_tokens long, n_known long, base_score double, score double",
    )
    return scored.select(
        F.col("id").alias(id_column),
        "train",
        "n_tokens",
        "n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
