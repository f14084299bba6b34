"""Shards and mixes on small rows: permutations, gapless slots, word targets."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from logloom.llm import mixing as M
from logloom.llm import sharding as S

DOCS = "doc_id long, text string, source string"


@pytest.mark.parametrize("total", [1, 2, 5, 64, 1000])
def test_permutation_and_its_inverse(total):
    numbers = np.arange(total)
    places = S.permute(numbers, total, seed=3)
    assert sorted(places) == list(numbers)
    assert (S.permute(places, total, 3, inverse=True) == numbers).all()


def test_place_and_row_agree():
    for number in range(50):
        shard, slot = S.place_of(number, 50, 7, seed=1)
        assert S.row_at(shard, slot, 50, 7, seed=1) == number


def test_shards_hold_every_row_once(spark):
    rows = [(i, None if i % 9 == 0 else f"t{i % 4}", 5) for i in range(95)] + [(7, "same", 5)] * 40
    df = spark.createDataFrame(rows, "id long, text string, shard int")  # `shard` is replaced
    out = S.shuffle_into_shards(df, 6).collect()
    assert Counter((r.id, r.text) for r in out) == Counter((r[0], r[1]) for r in rows)
    slots = {s: sorted(r.slot for r in out if r.shard == s) for s in range(6)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = S.shuffle_into_shards(df.repartition(5), 6).collect()
    assert Counter(map(tuple, out)) == Counter(map(tuple, again))


def test_shards_of_an_empty_table(spark):
    assert S.shuffle_into_shards(spark.createDataFrame([], "id long"), 3).collect() == []


def test_shared_words_stop_at_twice_the_size():
    assert M.share_words([100, 100, 100], [5, 2, 1], 450) == pytest.approx([200, 250 * 2 / 3, 250 / 3])
    assert M.share_words([0, 10], [5, 2], 15) == pytest.approx([0, 15])
    assert M.share_words([], [], 0) == []


def test_quotas_add_up_and_shards_are_even():
    quotas = np.array([40, 0, 7, 13])
    split = M.split_quotas(quotas, 7, np.random.default_rng(0))
    assert (split.sum(0) == quotas).all()
    assert split.sum(1).max() - split.sum(1).min() <= 1


def test_mix_meets_targets(spark):
    rows = [(i, " ".join(["w"] * (i % 20 + 1)), f"s{i % 3}") for i in range(3000)]
    rows += [(9001, None, "s0"), (9002, "", None), (9003, "three words here", None)]
    mixed = M.mix_sources(spark.createDataFrame(rows, DOCS), (5, 2, 1), share=1.5, shards=5)
    out = mixed.collect()
    assert len(out) == len(rows)
    for source in ("s0", "s1", "s2"):
        own = [r for r in out if r.source == source]
        taken = sum(r.size * len(r.draws) for r in own)
        assert abs(taken - own[0].target) <= 20
        assert sum(r.size for r in own) == own[0].source_size
    assert max(len(r.draws) for r in out) <= 2
    drawn = M.mixed_rows(mixed).collect()
    assert Counter(r.doc_id for r in drawn) == Counter({r.doc_id: len(r.draws) for r in out if r.draws})
    assert {r.shard for r in drawn} == set(range(5))


def test_tasks_of_a_mix_follow_the_data(spark):
    rows = [(i, "a few words", "s", 1, 2) for i in range(4000)]
    df = spark.createDataFrame(rows, DOCS + ", shard int, Shard_Order int")  # both are replaced
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    used = {}
    try:
        for partitions in (5, 60):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            drawn = M.mixed_rows(M.mix_sources(df, (1,), shards=3)).withColumn("part", F.spark_partition_id()).collect()
            used[partitions] = Counter(r.part for r in drawn)
            assert [(r.shard, r.shard_order) for r in drawn] == sorted((r.shard, r.shard_order) for r in drawn)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {p: len(n) for p, n in used.items()} == {5: 5, 60: 60}
    assert max(used[60].values()) < 3 * 4000 / 60


def test_mix_of_an_empty_table(spark):
    assert M.mix_sources(spark.createDataFrame([], DOCS), (1,)).collect() == []
