"""Credentials in texts, in plain sight or wrapped in layers of encoding.

Each text starts a worklist. A layer is scanned, then everything in it that decodes
(percent and Unicode escapes, base64, compressed bytes) joins the list as a new layer
with a map of its characters to the text's, until nothing new turns up. A layer seen
before at the same place is not read again, so data that decodes to itself ends.
Escapes of escapes count as one layer. Decoded bytes are kept as Latin-1 characters, as
credentials are ASCII.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "packed")
#: A compressed run that holds more than this is reported as a finding of kind "packed" and not read.
MAX_UNPACKED = 64 << 20
_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ASSIGN_WORDS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
_BASE64_LINES = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?:[\x20\t]*\r?\n[\x20\t]*[A-Za-z0-9+/_-]++)+")
_BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]+")
_ESCAPE = re.compile(r"%[0-9A-Fa-f]{2}|[\\%]u[0-9A-Fa-f]{4}")
#: Characters that escapes consist of; what lies outside such a run takes no part in any escape in it.
_ESCAPES = re.compile(r"[\\%][\\%u0-9A-Fa-f]{2,}")
_DIGITS = frozenset("0123456789ABCDEFabcdef")
#: How gzip and zlib data begin.
_COMPRESSED = re.compile(r"\x1f\x8b\x08|x[\x01^\x9c\xda]")
#: What a decoded text has if there is anything to find or to decode in it.
_SIGNS = re.compile(
    rf"(?ai:passw|secret|token|api)|AKIA|[0-9a-f]{{24}}|[A-Za-z0-9+/_-]{{16}}|{_ESCAPE.pattern}|{_COMPRESSED.pattern}"
)


class Layer(NamedTuple):
    """A decoded text and, for each of its characters, where its source starts and ends in the first text."""

    text: str
    start: np.ndarray | None = None
    end: np.ndarray | None = None

    def source(self, start: int, end: int) -> tuple[int, int]:
        if self.start is None:
            return start, end
        return int(self.start[start:end].min()), int(self.end[start:end].max())

    def bounds(self) -> tuple[np.ndarray, np.ndarray]:
        if self.start is None:
            at = np.arange(len(self.text))
            return at, at + 1
        return self.start, self.end


def scan_plain(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of credentials written plainly in a text."""
    lower = text.lower()
    if any(word in lower for word in _ASSIGN_WORDS):
        for found in _ASSIGN.finditer(text):
            if len(found[1]) >= 6:
                yield "assign", *found.span()
    if "AKIA" in text:
        for found in _ACCESS.finditer(text):
            yield "access", *found.span()
    for found in _HEX.finditer(text):
        yield "hex", *found.span()


def _resolve(run: str) -> tuple[list[str], list[int]]:
    """A run's characters with all escapes resolved, and where each one starts.

    A resolved character may complete another escape at once, so escapes of escapes take
    one pass however deep they are.
    """
    chars, starts = [], []
    for at, char in enumerate(run):
        chars.append(char)
        starts.append(at)
        while chars[-1] in _DIGITS:
            if len(chars) > 2 and chars[-3] == "%" and chars[-2] in _DIGITS:
                digits, width = 2, 3
            elif len(chars) > 5 and chars[-5] == "u" and chars[-6] in "%\\" and _DIGITS.issuperset(chars[-4:]):
                digits, width = 4, 6
            else:
                break
            chars[-width:] = [chr(int("".join(chars[-digits:]), 16))]
            del starts[1 - width :]
    return chars, starts


def _unescape(layer: Layer) -> Layer | None:
    """The layer with percent and Unicode escapes resolved, escaped bytes as Latin-1; None without escapes."""
    if not _ESCAPE.search(layer.text):
        return None
    first, last = layer.bounds()
    parts, starts, ends, done = [], [], [], 0
    for run in _ESCAPES.finditer(layer.text):
        if _ESCAPE.search(run[0]):
            chars, at = _resolve(run[0])
            at = run.start() + np.array([*at, len(run[0])])
            parts += [layer.text[done : run.start()], *chars]
            starts += [first[done : run.start()], first[at[:-1]]]
            ends += [last[done : run.start()], last[at[1:] - 1]]
            done = run.end()
    parts.append(layer.text[done:])
    return Layer("".join(parts), np.concatenate([*starts, first[done:]]), np.concatenate([*ends, last[done:]]))


def _unescape_all(layer: Layer) -> Iterator[Layer]:
    """The layer without escapes, and if that shows compressed data also with + read as a space, as forms write it."""
    plain = _unescape(layer)
    if plain is not None:
        yield plain
        if "+" in layer.text and "\x1f\x8b\x08" in plain.text:
            yield _unescape(layer._replace(text=layer.text.replace("+", " ")))


def _inflate(data: memoryview) -> tuple[bytes, int, bool]:
    """Contents of the compressed stream that data starts with, up to any damage, its length, and whether it is whole.

    Reading ends soon after MAX_UNPACKED bytes.
    """
    stream, parts, size, done = zlib.decompressobj(wbits=47), [], 0, 0
    while done < len(data) and not stream.eof and size <= MAX_UNPACKED:
        chunk, before = data[done : done + 4096], stream.copy()
        try:
            parts.append(stream.decompress(chunk))
        except zlib.error:
            # a failed call gives nothing, so the bytes before the damage go one by one
            for at in range(len(chunk)):
                try:
                    parts.append(before.decompress(chunk[at : at + 1]))
                except zlib.error:
                    break
            return b"".join(parts), done + len(chunk), False
        size += len(parts[-1])
        done += len(chunk)
    return b"".join(parts), done - len(stream.unused_data), stream.eof


def _unpack(layer: Layer) -> Iterator[tuple[bytes, int, int]]:
    """(contents, start, end) of compressed data in a decoded layer; members that follow each other are one."""
    found = _COMPRESSED.search(layer.text) if layer.start is not None else None
    data = memoryview(layer.text.encode("latin-1", "replace")) if found else None
    while found:
        contents, size, whole = _inflate(data[found.start() :])
        end = found.start() + size
        while whole and len(contents) <= MAX_UNPACKED and data[end : end + 3] == b"\x1f\x8b\x08":
            more, size, whole = _inflate(data[end:])
            contents, end = contents + more, end + size
        if contents:
            yield contents, *layer.source(found.start(), end)
        # what only looked like compressed data may hide the start of real one
        found = _COMPRESSED.search(layer.text, end if whole else found.start() + 1)


def _base64_runs(text: str) -> Iterator[tuple[str, np.ndarray]]:
    """Base64 runs and where their characters are: each run on its own, then lines of equal width as one.

    The last line of such a block may be shorter.
    """
    for run in _BASE64.finditer(text):
        yield run[0].rstrip("="), np.arange(*run.span())
    for block in _BASE64_LINES.finditer(text):
        lines = [line.span() for line in _BASE64_LINE.finditer(text, *block.span())]
        width = [b - a for a, b in lines]
        i = 0
        while i < len(lines) - 1:
            j = i + 1
            while j < len(lines) and width[j] == width[i]:
                j += 1
            # a shorter line ends this block, and may start the next one
            last = j + (j < len(lines) and width[j] < width[i])
            if width[i] >= 16 and last > i + 1:
                some = lines[i:last]
                yield "".join(text[a:b] for a, b in some), np.concatenate([np.arange(a, b) for a, b in some])
            i = j


def _readings(data: bytes) -> Iterator[tuple[str, np.ndarray | slice]]:
    """Texts worth reading that bytes may stand for, and which bytes their characters are.

    Latin-1 keeps all ASCII, whatever the bytes are; without zero bytes it shows UTF-16 of either byte order too.
    """
    text = data.decode("latin-1")
    if _SIGNS.search(text):
        yield text, slice(None)
    if "\0" in text and _SIGNS.search(short := text.replace("\0", "")):
        yield short, np.flatnonzero(np.frombuffer(data, np.uint8))


def _decode_base64(layer: Layer) -> Iterator[Layer]:
    """Layers for what base64 runs hold, read from each of their first four characters on.

    A path or a word right before the data looks like base64 itself and shifts its groups of four.
    """
    first = last = None
    for run, place in _base64_runs(layer.text):
        run = run.replace("-", "+").replace("_", "/")
        for skipped in range(4):
            # a single character after the last group of four holds no byte
            body = run[skipped : len(run) - ((len(run) - skipped) % 4 == 1)]
            data = base64.b64decode(body + "=" * (-len(body) % 4))
            for text, which in _readings(data):
                if first is None:
                    first, last = layer.bounds()
                bits = 8 * np.arange(len(data))[which]
                yield Layer(text, first[place[skipped + bits // 6]], last[place[skipped + (bits + 7) // 6]])


def find_in_text(text: str) -> list[tuple[str, int, int]]:
    """All credentials of a text as (kind, start, end) in code points, by start, then kind, then end."""
    found = set()
    work, seen = [Layer(text)], {(hash(text), 0, len(text))}
    while work:
        layer = work.pop()
        for kind, start, end in scan_plain(layer.text):
            found.add((kind, *layer.source(start, end)))
        decoded = [*_unescape_all(layer), *_decode_base64(layer)]
        for data, start, end in _unpack(layer):
            if len(data) > MAX_UNPACKED:
                found.add(("packed", start, end))
                continue
            decoded += [
                Layer(one, np.broadcast_to(start, len(one)), np.broadcast_to(end, len(one))) for one, _ in _readings(data)
            ]
        for one in decoded:
            if one.text and (key := (hash(one.text), *one.source(0, len(one.text)))) not in seen:
                seen.add(key)
                work.append(one)
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, plain, spans) of every row: credentials written plainly, and all with those in decoded layers.

    Both are arrays of (kind, start, end) in code points of the whole text, by start, then
    in the order of KINDS. Null texts are empty; repeated rows stay repeated.
    """
    spans = "array<struct<kind: string, start: bigint, end: bigint>>"
    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    made = rows.select("id", F.lit(None).cast(spans).alias("plain"), F.lit(None).cast(spans).alias("spans")).schema
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        as_rows = lambda spans: [{"kind": kind, "start": start, "end": end} for kind, start, end in spans]
        for batch in batches:
            plain, spans = [], []
            for one in batch.column(1):
                text = one.as_py() or ""
                plain.append(as_rows(sorted(scan_plain(text), key=lambda x: (x[1], KINDS.index(x[0])))))
                spans.append(as_rows(find_in_text(text)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(plain, arrow), pa.array(spans, arrow)], ["id", "plain", "spans"]
            )

    return rows.mapInArrow(run, made).withColumnRenamed("id", id_column)


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[REDACTED]") -> DataFrame:
    """`docs` with every credential, however wrapped, replaced by `mark`; overlapping ones by a single mark.

    All rows, columns and other characters stay, null texts too.
    """

    def clean(one: str | None) -> str | None:
        spans = find_in_text(one) if one else []
        parts, done = [], 0
        for _, start, end in spans:
            if start >= done:
                parts += [one[done:start], mark]
            done = max(done, end)
        return "".join(parts) + one[done:] if spans else one

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text)
            texts = pa.array([clean(one.as_py()) for one in batch.column(at)], batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), texts)

    return docs.mapInArrow(run, docs.schema)
