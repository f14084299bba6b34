"""Near-duplicate groups against brute force on made-up texts with many kinds of copies."""

from __future__ import annotations

import random

import numpy as np

from logloom.functions.storage import SharedTables
from logloom.llm import near_dedup as N
from logloom.llm.components import connected_components

DOCS = "doc_id long, text string, kept string"


def _brute_force(rows: list[tuple]) -> dict[int, int]:
    sets = {}
    for doc_id, text, _ in rows:
        words = (text or "").lower().split()
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 85 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {d: new if r == old else r for d, r in root.items()}
    return root


def test_groups_equal_brute_force(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(500)]
    rows, doc_id = [], 0
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([3, 8, 120, 300]))]
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 40)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((doc_id, " ".join(copy).upper() if rng.random() < 0.3 else "\n".join(copy), "x"))
            doc_id += 1
    rows += [(doc_id, None, "x"), (doc_id + 1, "", "x"), (doc_id + 2, " \t", "x"), (doc_id + 3, "One", "x"), (doc_id + 4, "one", "x")]
    out = N.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert len(out) == len(rows)
    assert {r.doc_id: r.component_id for r in out} == _brute_force(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in out)


def test_large_family_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(N, "BLOCK_TEXTS", 10)
    base = [f"b{i}" for i in range(200)]
    rows = [(i, " ".join([*base[: i % 190], f"x{i}", *base[i % 190 :]]), "x") for i in range(60)]
    out = N.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: r.component_id for r in out} == _brute_force(rows)


def test_rows_without_id_or_with_a_repeated_one(spark):
    text = "one two three four five six seven"
    rows = [(None, text, "x"), (3, text, "x"), (3, text, "x"), (5, text, "x")]
    out = sorted((r.doc_id or 0, r.component_id, r.kept) for r in N.near_duplicates(spark.createDataFrame(rows, DOCS)).collect())
    assert out == [(0, None, True), (3, 3, True), (3, 3, True), (5, 3, False)]


def test_versions_of_a_document_link_their_copies(spark):
    a, b = "one two three four five six", "seven eight nine ten eleven twelve"
    rows = [(1, a, "x"), (5, a, "x"), (3, b, "x"), (5, b, "x"), (7, "other words", "x")]
    out = sorted((r.doc_id, r.component_id) for r in N.near_duplicates(spark.createDataFrame(rows, DOCS)).collect())
    assert out == [(1, 1), (3, 1), (5, 1), (5, 1), (7, 7)]


def test_empty_table(spark):
    assert N.near_duplicates(spark.createDataFrame([], DOCS)).collect() == []


def test_sketch_estimates_similarity_and_fills_every_coordinate():
    rng = np.random.default_rng(0)
    common, a, b = (rng.integers(0, 2**63, n, dtype=np.uint64) for n in (800, 100, 100))
    left, right = N.sketch(np.concatenate([common, a])), N.sketch(np.concatenate([common, b]))
    assert abs((left == right).mean() - 0.8) < 0.09
    assert len(N.sketch(common[:1])) == N.SKETCH


def test_bands_fit_the_threshold():
    assert (N.band_rows(85), N.band_rows(80)) == (8, 6)
    for percent in (50, 70, 80, 85, 95):
        rows = N.band_rows(percent)
        assert (1 - (percent / 100) ** rows) ** (N.SKETCH // rows) < 1e-6


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    with SharedTables(spark) as tables:
        found = {r.node: r.root for r in connected_components(edges, tables).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {101: 100}
