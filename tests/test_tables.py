"""Sliced tables stay whole while versions come, go and are merged."""

from __future__ import annotations

import tempfile

from touchline.sources import tables


def test_reads_open_live_versions_alone(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    want, schema = {}, None

    def read():
        return {r.part: r.value for r in tables.read_slices(spark, root, "rows", schema).collect()}

    for value, parts in enumerate(["ab", "bc", "b", "d", "a", "b"]):
        rows = spark.createDataFrame([(part, value) for part in parts], "part string, value long")
        schema = rows.schema
        tables.publish_slices({"rows": rows, "twice": rows.union(rows)}, root, ["part"], rows.select("part"))
        want |= dict.fromkeys(parts, value)
        assert read() == want

    def versions():
        files = tables.read_slices(spark, root, "rows", schema).inputFiles()
        return {f.split("/version=")[1].split("/")[0] for f in files if "/version=" in f}

    assert len(versions()) == 4  # of six, two have no slice left
    schemas = {"rows": schema, "twice": schema}
    tables.compact_slices(spark, root, schemas, most=4)
    assert len(versions()) == 4
    tables.compact_slices(spark, root, schemas, most=3)
    assert len(versions()) == 1 and read() == want
    assert tables.read_slices(spark, root, "twice", schema).count() == 2 * len(want)
