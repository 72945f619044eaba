"""Allow and block lists for URLs, matched in one walk over a trie.

The trie's first levels are host labels from the right, so one entry covers a host and
its subdomains; below a host follow its paths' segments. All entries on a URL's way
through the trie fit it, and the longest decides. Lists too long for a trie in every task
are a table that URLs are joined with, to the same result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Entries a trie may hold; every task gets a copy of about 500 bytes for each. Longer lists are joined.
MAX_RULES = 100_000


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


class _Node:
    __slots__ = ("children", "paths", "ends", "longest")

    def __init__(self):
        self.children: dict[str, _Node] = {}
        self.paths: _Node | None = None
        # by the part of a last segment that must begin the URL's segment
        self.ends: dict[str, tuple[str, str]] = {}
        self.longest = -1

    def child(self, name: str) -> _Node:
        return self.children.setdefault(name, _Node())


def build_trie(rules: Iterable[Rule]) -> _Node:
    """A trie of all rules; of equal ones that disagree, block holds."""
    root = _Node()
    for verdict, host, path in rules:
        node = root
        for label in reversed(host.lower().split(".")):
            node = node.child(label)
        node.paths = node = node.paths or _Node()
        *segments, last = path.split("/")
        for segment in segments:
            node = node.child(segment)
        if node.ends.get(last, ("allow",))[0] == "allow":
            node.ends[last] = (verdict, host.lower() + path)
            node.longest = max(node.longest, len(last))
    return root


def split_url(url: str | None) -> tuple[str, str]:
    """Host with A-Z lower-cased, and path; both empty without ``://``. Port and user stay in the host."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.translate(_LOWER), slash + path


_LOWER = {upper: upper + 32 for upper in range(65, 91)}


def match_url(root: _Node, host: str, path: str) -> tuple[str, str] | None:
    """Verdict and rule of the longest entry that fits; of two as long, the longer host's."""
    best, size = None, -1
    segments = path.split("/")
    node: _Node | None = root
    for label in reversed(host.split(".")):
        if (node := node.children.get(label)) is None:
            break
        step = node.paths
        for segment in segments:
            if step is None:
                break
            for n in range(min(len(segment), step.longest) + 1):
                end = step.ends.get(segment[:n])
                if end and len(end[1]) >= size:
                    best, size = end, len(end[1])
            step = step.children.get(segment)
    return best


def join_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, path, rule, verdict) for each different host and path of `urls` that an entry of the table `rules` fits.

    A URL asks for each of its hosts from the right which lengths of path have entries, and
    then for its own path of each length. So it meets one row for every such length, however
    many entries a host has.
    """
    rules = rules.groupBy(F.lower("host").alias("rule_host"), F.col("path").alias("rule_path"))
    rules = rules.agg(F.max("verdict").alias("verdict"))  # block comes after allow
    lengths = rules.groupBy("rule_host").agg(F.collect_set(F.length("rule_path")).alias("lengths"))

    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."))
    asking = urls.select("host", "path").distinct().withColumn("rule_host", F.explode(hosts))
    asking = asking.join(lengths, "rule_host").withColumn("length", F.explode("lengths"))
    asking = asking.where(F.col("length") <= F.length("path"))
    asking = asking.withColumn("rule_path", F.substr("path", F.lit(1), "length"))
    rule = F.concat("rule_host", "rule_path")
    best = F.max_by(F.struct(rule.alias("rule"), "verdict"), F.struct(F.length(rule), F.length("rule_host")))
    return asking.join(rules, ["rule_host", "rule_path"]).groupBy("host", "path").agg(best.alias("best")).select("host", "path", "best.*")


def filter_urls(
    pages: DataFrame,
    rules: Iterable[Rule] | DataFrame,
    default: str = "allow",
    id_column: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """(id, host, path, rule, verdict) of every row.

    A rule fits its host and all subdomains where the URL's path starts with the rule's.
    `rules` may be a table (verdict, host, path) of any size. Without a fitting rule the
    verdict is `default` and rule is null, as for null URLs and those without ``://``.
    Repeated rows stay repeated; other columns are not read.
    """
    spark = pages.sparkSession
    if isinstance(rules, DataFrame):
        some = rules.select("verdict", "host", "path").limit(MAX_RULES + 1).collect()
        rules = rules if len(some) > MAX_RULES else [Rule(*r) for r in some]
    else:
        rules = list(rules)
        if len(rules) > MAX_RULES:
            rules = spark.createDataFrame(rules, "verdict string, host string, path string")
    table = rules if isinstance(rules, DataFrame) else None
    shared = spark.sparkContext.broadcast([] if table is not None else rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root = build_trie(shared.value)
        for batch in batches:
            rows = []
            for one in batch.column(1).to_pylist():
                host, path = split_url(one)
                verdict, rule = match_url(root, host, path) or (default, None)
                rows.append((host, path, rule, verdict))
            columns = [pa.array(x, pa.string()) for x in (zip(*rows) if rows else ((),) * 4)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "host", "path", "rule", "verdict"])

    rows = pages.select(F.col(id_column).alias("id"), F.col(url).alias("url"))
    made = rows.select("id", *[F.lit(None).cast("string").alias(c) for c in ("host", "path", "rule", "verdict")])
    judged = rows.mapInArrow(run, made.schema)
    if table is not None:
        judged = judged.drop("rule", "verdict")
        judged = judged.join(join_rules(judged, table), ["host", "path"], "left")
        judged = judged.select("id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
    return judged.withColumnRenamed("id", id_column)
