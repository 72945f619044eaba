"""Jobs over whole tables, with every column of their results."""

from __future__ import annotations

import hashlib
import os
import re

import pytest

from touchline.llm import queries
from touchline.plans.inputs import read_input

PATTERNS = {
    "assign": r"""(?ai:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
}
LEAST = {"assign": 6, "access": 20, "hex": 24}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_secrets_equal_their_patterns(spark, data_root, folder):
    tables = os.path.join(data_root, folder)

    def plain(text: str) -> tuple:
        spans = [
            (m.start(), list(LEAST).index(kind), f"{kind}:{m.start()}:{m.end()}")
            for kind, pattern in PATTERNS.items()
            for m in re.finditer(pattern, text)
            if len(m[m.re.groups]) >= LEAST[kind]
        ]
        counts = [sum(kind == at for _, kind, _ in spans) for at in range(3)]
        return *counts, hashlib.sha256(",".join(s for *_, s in sorted(spans)).encode()).hexdigest()

    want = sorted(str((r.doc_id, *plain(r.text or ""))) for r in read_input(spark, tables, "documents").collect())
    got = queries.document_secrets(spark, tables).drop("spans").collect()
    assert sorted(str(tuple(r)) for r in got) == want


@pytest.mark.parametrize(
    "job",
    [
        queries.document_quality,
        queries.source_mix,
        queries.document_likelihood,
        queries.document_copies,
        queries.document_tokens,
    ],
)
def test_every_document_has_a_full_row(spark, data_root, job):
    tables = os.path.join(data_root, "odd")
    rows = job(spark, tables).collect()
    documents = read_input(spark, tables, "documents").select("doc_id").collect()
    assert sorted(str(r.doc_id) for r in rows) == sorted(str(r.doc_id) for r in documents)
    optional = {"doc_id", "source"}
    assert all(value is not None for r in rows for name, value in r.asDict().items() if name not in optional)


def test_verdicts_follow_the_longest_rule(spark, data_root):
    for row in queries.page_verdicts(spark, os.path.join(data_root, "odd")).collect():
        fits = [
            rule
            for rule in queries.URL_RULES
            if f".{row.host}".endswith(f".{rule.host}") and row.path.startswith(rule.path)
        ]
        best = max(fits, key=lambda rule: len(rule.host + rule.path), default=None)
        assert (row.rule, row.verdict) == ((best.host + best.path, best.verdict) if best else (None, "allow"))
