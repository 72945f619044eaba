"""Quality rules on words, lines and how a public tokeniser takes to a text.

A tokeniser's vocabulary holds what it saw often. Text that it cuts into short pieces
or raw bytes, or spells with very few different tokens, is seldom prose of a language
it knows. Bands for each language say which values pass.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.words import BITS_AS_BYTES, WHITE_SPACE, hash_ranges, lane_sums, split_words, text_bytes, text_slices

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: How the vocabulary's tokeniser cuts text before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
_CACHED_WORDS = 500_000
#: Larger slices than other operators take share more words.
_SLICE = 1 << 21
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens", "n_byte_tokens")


class Band(NamedTuple):
    """Values of a language that pass."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_byte_share: float
    min_entropy_share: float


#: By language code; None is for every other language and for texts without one.
BANDS = {
    "en": Band(1.3, 9, 0.02, 0.7),
    "de": Band(1.2, 9, 0.08, 0.7),
    "es": Band(1.2, 9, 0.08, 0.7),
    "fr": Band(1.1, 9, 0.08, 0.7),
    None: Band(0.5, 9, 0.7, 0.6),
}


class _Tokens:
    """Token ids of words, each taken with the space before it."""

    def __init__(self, vocabulary: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self.encoding = tiktoken.Encoding("words", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        # a token that is a piece of a character, as rare scripts and broken text need
        self.is_byte = np.zeros(max(ranks.values()) + 1, bool)
        self.is_byte[[rank for token, rank in ranks.items() if len(token) == 1 and token[0] > 127]] = True
        self.opens_word = np.zeros(len(self.is_byte), bool)
        self.opens_word[[rank for token, rank in ranks.items() if token[0] == 32]] = True
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[int, int] = {}
        self.ids, self.first = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def slots_of(self, keys: list[int], data: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
        """Slots of words by hash; slot s has the tokens ids[first[s]:first[s + 1]]."""
        if len(self.slots) > _CACHED_WORDS:
            self._forget()
        slots = np.fromiter((self.slots.get(key, -1) for key in keys), np.int64, len(keys))
        if len(new := np.flatnonzero(slots < 0)):
            view = memoryview(data)
            words = [str(view[a:b], "utf-8") for a, b in (spans[i] for i in new.tolist())]
            ids, sizes = self._encode(words)
            slots[new] = len(self.slots) + np.arange(len(new))
            self.slots.update((keys[i], slot) for i, slot in zip(new.tolist(), slots[new].tolist()))
            self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(sizes)])
            self.ids = np.concatenate([self.ids, ids])
        return slots

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all words, and how many each has."""
        joined = " " + " ".join(words)
        if len(joined.split()) == len(words):
            # pieces never cross the spaces, so a token that starts with one starts a word
            ids = self.encoding.encode_to_numpy(joined).astype(np.int64)
            starts = np.flatnonzero(self.opens_word[ids])
            return ids, np.diff(np.append(starts, len(ids)))
        # other white space inside words could join pieces of neighbours
        lists = [self.encoding.encode_ordinary(" " + word) for word in words]
        return np.array([i for ids in lists for i in ids], np.int64), np.array([len(ids) for ids in lists])


def _repeated_words(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text, the words inside windows of REPEAT_WINDOW words that occur twice or more in it."""
    n = np.diff(first)
    text = np.repeat(np.arange(len(n)), n)
    at = np.flatnonzero(np.repeat(first[1:], n) - np.arange(len(hashes)) >= REPEAT_WINDOW)
    key = text[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for k in range(REPEAT_WINDOW):
        key = (key ^ hashes[at + k]) * np.uint64(0xC2B2AE3D27D4EB4F)
        key ^= key >> np.uint64(29)
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    again = np.zeros(len(at), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    edge = np.zeros(len(hashes) + 1, np.int64)
    edge[at[again]] += 1
    edge[at[again] + REPEAT_WINDOW] -= 1
    covered = np.concatenate([[0], np.cumsum(np.cumsum(edge)[:-1] > 0)])
    return covered[first[1:]] - covered[first[:-1]]


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    """Per text, its lines that hold a word and equal an earlier line."""
    data, offsets = text_bytes(texts)
    cuts = np.flatnonzero(data == 10)
    start = np.sort(np.concatenate([offsets[:-1], cuts + 1]))
    end = np.sort(np.concatenate([offsets[1:], cuts]))
    # a line start at a text's end, or after its last \\n, opens an empty line of that text
    text = np.searchsorted(offsets[1:], end, "left")
    blank = np.zeros(256, bool)
    blank[list(WHITE_SPACE)] = True
    filled = np.concatenate([[0], np.cumsum(~blank[data])])
    held = filled[end] > filled[start]
    start, end, text = start[held], end[held], text[held]
    key = hash_ranges(data, start, end) ^ (text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, earliest = np.unique(key, return_index=True)
    size = len(texts)
    return np.bincount(text, minlength=size) - np.bincount(text[earliest], minlength=size)


def _measure(texts: pa.Array, tokens: _Tokens) -> tuple[list[np.ndarray], np.ndarray]:
    """The _MEASURES of each text of a slice, and the entropy of its tokens in bits."""
    words = split_words(texts, lower=False)
    first, size = words.first, len(texts)
    hashes = hash_ranges(words.data, words.start, words.end)

    # bit 0: a character's first byte inside a word; bit 1: a symbol
    kinds = np.zeros(256, np.uint8)
    kinds[[b for b in range(256) if b & 0xC0 != 0x80]] = 1
    kinds[32] = 0
    kinds[list(SYMBOLS)] |= 2
    byte_first = np.append(words.start, len(words.data))[first]
    counts = lane_sums(BITS_AS_BYTES[kinds[words.data]], byte_first)

    key, example, word = np.unique(hashes, return_index=True, return_inverse=True)
    spans = list(zip(words.start[example].tolist(), words.end[example].tolist()))
    slot = tokens.slots_of(key.tolist(), words.data, spans)[word]
    begin, flat = tokens.first[slot], tokens.ids

    n = tokens.first[slot + 1] - begin
    token_first = np.concatenate([[0], np.cumsum(n)])
    at = np.arange(token_first[-1]) + np.repeat(begin - token_first[:-1], n)
    token_first = token_first[first]
    n_tokens = np.diff(token_first)
    text = np.repeat(np.arange(size), n_tokens)
    is_byte = np.bincount(text, tokens.is_byte[flat[at]], size)
    kinds_of_token, times = np.unique(text << 20 | flat[at], return_counts=True)
    spread = np.bincount(kinds_of_token >> 20, times * np.log2(times), size)
    total = np.maximum(n_tokens, 1)
    entropy = np.log2(total) - spread / total
    measures = [
        np.diff(first),
        counts[:, 0],
        counts[:, 1],
        _repeated_lines(texts),
        _repeated_words(hashes, first),
        n_tokens,
        is_byte.astype(np.int64),
    ]
    return measures, entropy


def _passes(band: Band) -> Column:
    # the most entropy that so many tokens can have grows with their number, up to common prose's
    most = F.least(F.log2("n_tokens"), F.lit(8.0))
    return (
        F.col("word_chars").between(
            band.min_chars_per_token * F.col("n_tokens"), band.max_chars_per_token * F.col("n_tokens")
        )
        & (F.col("n_byte_tokens") <= band.max_byte_share * F.col("n_tokens"))
        & (F.col("entropy") >= band.min_entropy_share * most)
    )


def judge_texts(
    docs: DataFrame,
    vocabulary: str | None = None,
    bands: Mapping[str | None, Band] = BANDS,
    id_column: str = "doc_id",
    text: str = "text",
    language: str = "lang",
) -> DataFrame:
    """One row per row of `docs`: counts of words, symbols, repeats and tokens, and two verdicts.

    base_failed: fewer than MIN_WORDS words, or over MAX_REPEATED_PERCENT of them in
    repeated windows. kept: not base_failed and every tokeniser measure within the
    language's band. `vocabulary` is a rank file; by default VOCABULARY in the folder
    that TOKENIZER_DIR names. Null texts have no words and fail.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_column).alias("id"), F.col(language).alias("language"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _Tokens(shared.value)
        for batch in batches:
            for at, part in text_slices(batch.column(2), _SLICE):
                measures, entropy = _measure(part, tokens)
                same = batch.slice(at, len(part)).columns[:2]
                yield pa.RecordBatch.from_arrays(
                    [*same, *(pa.array(x, pa.int64()) for x in measures), pa.array(entropy)],
                    ["id", "language", *_MEASURES, "entropy"],
                )

    made = rows.drop("text").withColumns({x: F.lit(0).cast("long") for x in _MEASURES} | {"entropy": F.lit(0.0)})
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    passes = _passes(bands[None])
    for name, band in bands.items():
        if name is not None:
            passes = F.when(F.col("language") == name, _passes(band)).otherwise(passes)
    return (
        rows.mapInArrow(run, made.schema)
        .withColumn("base_failed", failed)
        .withColumn("kept", F.coalesce(~failed & passes, F.lit(False)))
        .withColumnRenamed("id", id_column)
        .withColumnRenamed("language", language)
    )
