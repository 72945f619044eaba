"""An adaptive radix tree over keys made of fixed-width turn ids.

A node holds the bytes that all keys below it have in common, and its children in a
layout that grows with their number. Branches may fall inside an id; only depths where an
id ends stand for a sequence of turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

#: Bytes of a turn's id. The last four say how long the turn's text is.
WIDTH = 16


@dataclass(slots=True)
class Run:
    """The conversations that consist of the same turns."""

    count: int
    least: int
    digest: str | None


class Node:
    """A node with its part of the key, the conversations that end here, and sums over its subtree."""

    __slots__ = ("part", "labels", "children", "run", "count", "least", "tops", "leaves", "saved")

    def __init__(self, part: bytes, run: Run | None = None):
        self.part, self.run = part, run
        self.labels: bytearray | None = bytearray()
        self.children: list[Node | None] = []

    def child(self, byte: int) -> Node | None:
        """The child whose part begins with `byte`."""
        if self.labels is None:
            return self.children[byte]
        if len(self.labels) == 256:
            place = self.labels[byte]
            return self.children[place - 1] if place else None
        place = self.labels.find(byte)
        return self.children[place] if place >= 0 else None

    def add(self, node: Node) -> None:
        """Add a child: a list of labels for up to 16, then places by label for up to 48, then a child for each label."""
        byte, n = node.part[0], len(self.children)
        if self.labels is not None and len(self.labels) == n == 16:
            places = bytearray(256)
            for place, label in enumerate(self.labels, 1):
                places[label] = place
            self.labels = places
        elif self.labels is not None and n == 48:
            self.children = [self.child(label) for label in range(256)]
            self.labels = None
        if self.labels is None:
            self.children[byte] = node
            return
        self.children.append(node)
        if len(self.labels) == 256:
            self.labels[byte] = len(self.children)
        else:
            self.labels.append(byte)

    def below(self) -> Iterator[Node]:
        return (child for child in self.children if child is not None)

    def split(self, at: int) -> None:
        """Keep the first `at` bytes here and hang everything else below."""
        lower = Node(self.part[at:], self.run)
        lower.labels, lower.children = self.labels, self.children
        self.part, self.run, self.labels, self.children = self.part[:at], None, bytearray(), []
        self.add(lower)


def common_length(a: bytes, b: bytes) -> int:
    """How many bytes a and b share from their start."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    apart = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (apart.bit_length() + 7) // 8


def insert(root: Node, key: bytes, run: Run) -> None:
    node, at = root, 0
    while True:
        same = common_length(node.part, key[at : at + len(node.part)])
        if same < len(node.part):
            node.split(same)
        at += same
        if at == len(key):
            node.run = run
            return
        if (child := node.child(key[at])) is None:
            node.add(Node(key[at:], run))
            return
        node = child


def turn_depths(node: Node, start: int) -> range:
    """Depths in bytes, within the part of a node that begins at `start`, at which a turn ends."""
    return range(start + WIDTH - start % WIDTH, start + len(node.part) + 1, WIDTH)


def text_bytes(node: Node, start: int, depth: int) -> int:
    """Length of the text of the turn that ends at `depth`."""
    return int.from_bytes(node.part[depth - 4 - start : depth - start])


def sum_up(root: Node) -> None:
    """Fill in every node's sums: conversations, least id, topmost turns, leaves, and bytes that sharing saves."""
    order, stack = [], [(root, 0)]
    while stack:
        node, start = stack.pop()
        order.append((node, start))
        stack += [(child, start + len(node.part)) for child in node.below()]
    for node, start in reversed(order):
        below, run = list(node.below()), node.run
        node.count = sum(c.count for c in below) + (run.count if run else 0)
        node.least = min([c.least for c in below] + ([run.least] if run else []))
        node.leaves = sum(c.leaves for c in below) if below else 1
        depths = turn_depths(node, start)
        node.tops = 1 if depths else sum(c.tops for c in below)
        own = sum(text_bytes(node, start, depth) for depth in depths)
        node.saved = (node.count - 1) * own + sum(c.saved for c in below)
