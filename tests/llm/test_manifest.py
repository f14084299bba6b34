"""Merkle manifests against a tree built directly in Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from logloom.llm import manifest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """Root over `nodes`, and for each one the siblings per level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            run = i - i % 8
            paths[leaf].append(("".join(nodes[run:i]), "".join(nodes[i + 1 : run + 8])))
        nodes = [h(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
        at = [i // 8 for i in at]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_manifest_equals_a_direct_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 8**levels)
    sizes = {None: 1, "": 8, "a": 9, "B": 65, "é": 520, "b": 2, "z": 7, "zz": 64, "c": 3, "d": 1}
    rows = [(g, i if i else None, h(str(g), str(i // 2)), "x") for g, n in sizes.items() for i in range(n)]  # some leaves are equal
    df = spark.createDataFrame(rows, "group string, id long, leaf string, path string").repartition(5)
    out = manifest.build_manifest(df, "group", "id").withColumn("folded", manifest.fold(F.col("leaf"), F.col("path"))).collect()
    assert len(out) == len(rows)
    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([r[2] for r in rows if r[0] == g]) for g in groups}
    root, above = tree([trees[g][0] for g in groups])
    for r in out:
        assert (r.subroot, r.root, r.folded) == (trees[r.group][0], root, root)
        want = trees[r.group][1][r.id or 0] + above[groups.index(r.group)]
        assert [tuple(s) for s in r.path] == want


def test_one_row_and_no_rows(spark):
    df = spark.createDataFrame([("a", 1, h("x"))], "group string, id long, leaf string")
    row = manifest.build_manifest(df, "group", "id").first()
    assert (row.subroot, row.root, row.path) == (h("x"), h("x"), [])
    assert manifest.build_manifest(df.limit(0), "group", "id").count() == 0


def test_fields_tell_null_empty_and_split_texts_apart(spark):
    df = spark.createDataFrame([(None,), ("",), ("é1",)], "t string")
    assert [r[0] for r in df.select(manifest.field_text(F.col("t"))).collect()] == ["-", "0:", "3:é1"]
