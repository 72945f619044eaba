"""The trie of all conversations that begin with the same turns, with what sharing them saves.

Conversations are sorted by their turns across the cluster. Each task builds radix trees
over stretches of that order. A sequence of turns that lies inside a stretch is complete
there. Those that reach over a stretch's ends are shared with its neighbours: they are
summed up over stretches, and what two neighbours both counted is taken off once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.radix_tree import WIDTH, Node, Run, common_length, insert, sum_up, text_bytes, turn_depths
from touchline.llm.store import stored

#: Different conversations in one tree.
STRETCH = 20_000
#: Ids that are joined into one piece of text.
PIECE = 10_000
NOTHING = hashlib.sha256().hexdigest()

_SUMS = "n_convs long, n_children long, n_leaves long, saved_tokens long"
#: A task's rows: every sequence of turns, those that other tasks may share with the name of their `node`;
#: for these also the `ids` that end there, in pieces; and the task's `first` and `last` key.
_PARTS = f"""stretch long, node binary, parent binary, depth long, conv_id long, parent_conv_id long, {_SUMS},
    ends_sha256 string, piece long, ids string, first binary, last binary"""
_COLUMNS = [c.split()[0] for c in _PARTS.split(",")]


def turn_id(turn: Column) -> Column:
    """Twelve bytes of a hash of a turn's role and text, and the text's length in four."""
    role, text = (F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
    hashed = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    return F.unhex(F.concat(F.substring(hashed, 1, 2 * WIDTH - 8), F.lpad(F.hex(F.octet_length(text)), 8, "0")))


def _name(key: bytes) -> bytes:
    return hashlib.blake2b(key, digest_size=16).digest()


class _Stretch:
    """A tree over consecutive keys, and the ids of conversations whose run may go on beyond it."""

    def __init__(self, number: int):
        self.number, self.root, self.size = number, Node(b""), 0
        self.first = self.last = b""
        self.pieces: dict[bytes, list[str]] = {}

    def add(self, key: bytes, ids: list[int]) -> None:
        pieces = [",".join(map(str, ids[n : n + PIECE])) for n in range(0, len(ids), PIECE)]
        if self.size > 1:
            del self.pieces[self.last]  # now known to end inside
        self.first = key if not self.size else self.first
        self.last, self.size = key, self.size + 1
        self.pieces[key] = pieces
        digest = hashlib.sha256(",".join(pieces).encode()).hexdigest()
        insert(self.root, key, Run(len(ids), ids[0], digest))

    def rows(self) -> Iterator[dict]:
        """Every sequence of turns, and the open ones' pieces of ids."""
        sum_up(self.root)
        stack = [(self.root, 0, b"", None, None)]
        while stack:
            node, start, key, parent, parent_id = stack.pop()
            key, end = key + node.part, start + len(node.part)
            shared = max(common_length(key, self.first), common_length(key, self.last))
            below = list(node.below())
            saved = node.saved
            for depth in turn_depths(node, start) if key else [0]:
                inner = depth + WIDTH <= end
                is_open = depth <= shared
                ends = node.run.digest if node.run and depth == end else None
                row = {
                    "stretch": self.number,
                    "parent": parent,
                    "depth": depth // WIDTH,
                    "conv_id": node.least,
                    "parent_conv_id": parent_id,
                    "n_convs": node.count,
                    "n_children": 1 if inner else sum(c.tops for c in below),
                    "n_leaves": node.leaves,
                    "saved_tokens": saved,
                    "ends_sha256": ends or NOTHING,
                }
                parent, parent_id = None, node.least
                if is_open:
                    parent, parent_id = _name(key[:depth]), None
                    row |= {"node": parent, "ends_sha256": None if key[:depth] in self.pieces else ends}
                yield row
                if depth:
                    saved -= (node.count - 1) * text_bytes(node, start, depth)
            stack += [(child, end, key, parent, parent_id) for child in below]
        for key, pieces in self.pieces.items():
            for n, ids in enumerate(pieces):
                yield {"stretch": self.number, "node": _name(key), "piece": n, "ids": ids}


def counted_twice(last: bytes, first: bytes) -> Iterator[dict]:
    """What to add to the sums of sequences that end one stretch and begin the next, which both have counted."""
    depth = common_length(last, first) // WIDTH * WIDTH
    saved, deepest = 0, depth
    while depth >= 0:
        if depth:
            saved += int.from_bytes(first[depth - 4 : depth])
        yield {
            "node": _name(first[:depth]),
            "n_convs": 0,
            "n_children": -(depth < deepest),
            "n_leaves": -(deepest == len(last)),
            "saved_tokens": saved,
        }
        depth -= WIDTH


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    some = []
    for row in rows:
        some.append(row)
        if len(some) == PIECE:
            yield pa.RecordBatch.from_pylist(some, schema)
            some = []
    yield pa.RecordBatch.from_pylist(some, schema)


_ARROW = pa.schema(
    [(n, {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}[t]) for n, t in (c.split() for c in _PARTS.split(","))]
)


def _plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of _PARTS from keys and ids in order."""

    def runs() -> Iterator[tuple[bytes, list[int]]]:
        key, ids = None, []
        for batch in batches:
            for turns, one in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if (new := b"".join(turns)) != key:
                    if ids:
                        yield key, ids
                    key, ids = new, []
                ids.append(one)
        if ids:
            yield key, ids

    def rows() -> Iterator[dict]:
        number = TaskContext.get().partitionId() << 32
        stretch, first = _Stretch(number), None
        for key, ids in runs():
            first = key if first is None else first
            if stretch.size == STRETCH:
                yield from stretch.rows()
                yield from counted_twice(stretch.last, key)
                stretch = _Stretch(stretch.number + 1)
            stretch.add(key, ids)
        if stretch.size:
            yield from stretch.rows()
            yield {"stretch": number, "first": first, "last": stretch.last}

    yield from _batches(rows(), _ARROW)


def _between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What neighbouring tasks both counted, from the last key of one and the first of the next."""
    pairs = (pair for batch in batches for pair in zip(*(c.to_pylist() for c in batch.columns)))
    yield from _batches((row for last, first in pairs for row in counted_twice(last, first)), _ARROW)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's ids, whose pieces come in order."""

    def digests() -> Iterator[dict]:
        node, digest = None, None
        for batch in batches:
            for one, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if one != node:
                    if digest:
                        yield {"node": node, "digest": digest.hexdigest()}
                    node, digest = one, hashlib.sha256()
                else:
                    digest.update(b",")
                digest.update(ids.encode())
        if digest:
            yield {"node": node, "digest": digest.hexdigest()}

    yield from _batches(digests(), pa.schema([("node", pa.binary()), ("digest", pa.string())]))


def prefix_trie(conversations: DataFrame, id_column: str = "conv_id", turns: str = "turns") -> DataFrame:
    """A row for each different sequence of turns that some conversation begins with, the empty one included.

    `turns` is an array of (role, text); null roles and texts are empty, and a null array
    has no turns. Conversations with a null id take no part, repeated rows count each, and
    without conversations there are no rows. Ids are integers.

    (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens,
    ends_sha256): the least id among the n_convs conversations that begin with the
    sequence; its length; the same id of the sequence one turn shorter; how many
    sequences are one turn longer; how many below it, itself included, are continued by
    none; the bytes of text that storing each shared turn once saves, from its last turn
    on; and the digest of the ids, in order, of conversations that are just this sequence.
    """
    ids = F.col(id_column).cast("long").alias("id")
    path = F.transform(F.coalesce(turns, F.array()), turn_id).alias("path")
    keys = stored(conversations.where(F.col(id_column).isNotNull()).select(path, ids), "turn-ids")
    order = keys.repartitionByRange("path", "id").sortWithinPartitions("path", "id")
    parts = stored(order.mapInArrow(_plant, _PARTS), "trie-parts")

    # one row for each task
    follow = F.lead("first").over(Window.orderBy("stretch"))
    edges = parts.where("first is not null").select("last", follow.alias("next")).where("next is not null")
    shared = parts.where("node is not null and ids is null").unionByName(edges.mapInArrow(_between, _PARTS))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    least = [F.min(c).alias(c) for c in ("parent", "depth", "conv_id", "ends_sha256")]
    pieces = parts.where("ids is not null").repartition("node").sortWithinPartitions("node", "stretch", "piece")
    digests = pieces.select("node", "ids").mapInArrow(_digests, "node binary, digest string")
    shared = stored(shared.groupBy("node").agg(*least, *sums).join(digests, "node", "left"), "shared-turns")

    result = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    above = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    shared = shared.withColumn("ends_sha256", F.coalesce("digest", "ends_sha256", F.lit(NOTHING)))
    shared = shared.join(above, "parent", "left").select(result)

    inside = parts.where("node is null and depth is not null")
    # each stretch asks for its own open sequences, so a common first turn is not one key for all
    asked = parts.where("node is not null and depth is not null").select("stretch", F.col("node").alias("parent"))
    told = asked.join(above, "parent")
    hanging = inside.where("parent is not null").drop("parent_conv_id").join(told, ["stretch", "parent"])
    found = shared.unionByName(inside.where("parent is null").select(result)).unionByName(hanging.select(result))
    return found.withColumnRenamed("conv_id", id_column)
