"""Approximate nearest neighbours by cross-polytope hashing.

Vectors are scaled to unit length with one more coordinate, so that the largest inner product is
the smallest angle.  Each table turns them by a pseudo-rotation (random signs and fast Hadamard
transforms, three times) and assigns them to the nearest signed axis.  A query looks into the
buckets of its nearest axes in every table; what it finds is ranked by exact products.

How many axes are needed depends on the data.  It is measured: for a fixed number of queries
the true neighbours are found by brute force, and queries probe as many axes as find the wanted
share of those.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.storage import SharedTables

TABLES = 4
ROUNDS = 3
BLOCK_VECTORS = 8192
SAMPLE = 64  # queries that are answered by brute force
RECALL = 0.97  # share of their neighbours that probes must find
QUERY_BATCH = 512
HIT = "query long, query_id long, id long, score double"


def hadamard(x: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of every row, whose length is a power of two."""
    n, d = x.shape
    half = 1
    while half < d:
        x = x.reshape(n, d // (2 * half), 2, half)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(n, d)
        half *= 2
    return x / np.sqrt(d)


class PolytopeTables:
    """Hash tables for vectors of up to `width` coordinates and lengths of up to `longest`."""

    def __init__(self, width: int, longest: float, seed: int = 0):
        self._size = 1 << width.bit_length()  # room for one more coordinate
        self._longest = longest
        self._signs = np.random.default_rng(seed).choice([-1.0, 1.0], (TABLES, ROUNDS, self._size))

    def _turned(self, vectors: np.ndarray, as_queries: bool) -> np.ndarray:
        """Every vector in every table: tables x vectors x coordinates."""
        unit = np.zeros((len(vectors), self._size))
        lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
        unit[:, : vectors.shape[1]] = vectors / (lengths if as_queries else self._longest)
        if not as_queries:
            unit[:, -1] = np.sqrt(np.maximum(0.0, 1 - (lengths[:, 0] / self._longest) ** 2))
        turned = []
        for signs in self._signs:
            x = unit
            for s in signs:
                x = hadamard(x * s)
            turned.append(x)
        return np.array(turned)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """The nearest signed axis of each vector in each table: vectors x tables."""
        turned = self._turned(vectors, as_queries=False)
        axis = np.abs(turned).argmax(axis=2)
        negative = np.take_along_axis(turned, axis[:, :, None], axis=2)[:, :, 0] < 0
        return (2 * axis + negative).T

    def probes(self, queries: np.ndarray) -> np.ndarray:
        """All signed axes by distance, nearest first: queries x tables x axes."""
        turned = self._turned(queries, as_queries=True).transpose(1, 0, 2)
        both = np.stack([turned, -turned], axis=3).reshape(len(queries), TABLES, -1)
        return np.argsort(-both, axis=2, kind="stable")


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _best(query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, rough: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and exact products of the best `k` vectors, ties to the smaller id.

    `rough` are products whose last digits depend on how they were computed together."""
    if len(ids) > k:
        near = rough >= np.partition(rough, -k)[-k] - 1e-9 * np.abs(rough).max()
        ids, vectors = ids[near], vectors[near]
    scores = (vectors * query).sum(axis=1)
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _hits(queries: list[tuple], ids: np.ndarray, vectors: np.ndarray, k: int) -> pa.RecordBatch:
    """The best `k` of a block for each query (`key`, `id`, vector), without its own row."""
    found = []
    rough = np.array([q[2] for q in queries]) @ vectors.T
    for (key, own, query), products in zip(queries, rough, strict=True):
        others = ids != own
        best, scores = _best(query, ids[others], vectors[others], products[others], k)
        found += [(key, own, i, s) for i, s in zip(best.tolist(), scores.tolist(), strict=True)]
    columns = list(zip(*found, strict=True)) or [[]] * 4
    types = [pa.int64(), pa.int64(), pa.int64(), pa.float64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["query", "query_id", "id", "score"])


def _ranked(hits: DataFrame, k: int) -> DataFrame:
    """The best `k` different hits of each query, with their rank."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return hits.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _needed_probes(rows: DataFrame, hashes: PolytopeTables, k: int) -> int:
    """How many axes a query must probe in each table, from `SAMPLE` queries searched in full."""
    sample = rows.where("is_query").orderBy(F.xxhash64("id")).limit(SAMPLE).select("key", "id", "vector").collect()
    queries = [(r["key"], r["id"], np.array(r["vector"])) for r in sample]
    if not queries:
        return 1

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _hits(queries, batch["id"].to_numpy(), _matrix(batch["vector"]), k)

    hits = _ranked(rows.select("id", "vector").mapInArrow(search, HIT), k)
    few = F.broadcast(hits.select("query", "id"))  # k for each query
    pairs = rows.select("id", "vector").join(few, "id").select("query", "vector").collect()
    if not pairs:
        return 1
    ranks = hashes.probes(np.array([q[2] for q in queries])).argsort(axis=2)  # of every axis
    at = {q[0]: i for i, q in enumerate(queries)}
    buckets = hashes.buckets(np.array([p["vector"] for p in pairs]))
    needed = [min(ranks[at[p["query"]], range(TABLES), b]) + 1 for p, b in zip(pairs, buckets, strict=True)]
    return int(np.quantile(needed, RECALL, method="higher"))


def _in_tables(rows: DataFrame, hashes: PolytopeTables, probes: int | None) -> DataFrame:
    """Rows with a `place`, the table and axis, for each of their buckets: their own, or with
    `probes` that many for each table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, QUERY_BATCH):
                some = batch.slice(start, QUERY_BATCH)
                vectors = _matrix(some["vector"])
                axes = hashes.buckets(vectors)[:, :, None] if probes is None else hashes.probes(vectors)[:, :, :probes]
                places = (axes * TABLES + np.arange(TABLES)[None, :, None]).reshape(len(vectors), -1).astype(np.int32)
                ends = pa.array(np.arange(len(vectors) + 1, dtype=np.int32) * places.shape[1])
                lists = pa.ListArray.from_arrays(ends, pa.array(places.ravel()))
                yield pa.RecordBatch.from_arrays([some["key"], some["id"], some["vector"], lists], names=["key", "id", "vector", "places"])

    placed = rows.select("key", "id", "vector").mapInArrow(run, "key long, id long, vector array<double>, places array<int>")
    return placed.select("key", "id", "vector", F.explode("places").alias("place"))


def _search(rows: DataFrame, k: int) -> DataFrame:
    """Best `k` of every block for its queries.  A block's rows lie together, candidates first:
    these are held, queries pass by."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts, ids, vectors = None, [], None, None
        for batch in batches:
            places, asks = batch["place"].to_numpy(), batch["is_query"].to_numpy(zero_copy_only=False)
            numbers = zip(places.tolist(), batch["block"].to_pylist(), asks.tolist(), strict=True)
            start = 0
            for (place, number, is_query), run_ in groupby(numbers):
                end = start + sum(1 for _ in run_)
                if (place, number) != block:
                    block, parts, ids = (place, number), [], None
                part = batch.slice(start, end - start)
                start = end
                if not is_query:
                    parts.append((part["id"].to_numpy(), _matrix(part["vector"])))
                    continue
                if ids is None and parts:
                    ids, vectors = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
                for first in range(0, part.num_rows if parts else 0, QUERY_BATCH):
                    some = part.slice(first, QUERY_BATCH)
                    queries = list(zip(some["key"].to_pylist(), some["id"].to_pylist(), _matrix(some["vector"]), strict=True))
                    yield _hits(queries, ids, vectors, k)

    return rows.mapInArrow(run, HIT)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """About the `k` rows with the largest inner product for every row for which `is_query` holds:
    query_id, rank (from 1), vec_id and score, nearest first, ties to the smaller id.

    Scores are exact, in double precision; `RECALL` of the true neighbours are found.  A query
    never finds rows with its own id.  Rows without id, and vectors that are null, zero or hold null
    or non-finite components, take no part; missing trailing components count as zero.  Other
    columns are ignored.

    Of equal vectors only the k + 1 with the smallest ids are candidates, which no query can miss,
    so copies of one vector never fill a bucket.  Buckets are cut into blocks of a bounded size.
    A few numbers, `SAMPLE` queries and their neighbours reach the driver."""
    spark = vectors.sparkSession
    with SharedTables(spark, "neighbours") as tables:
        numbers = F.transform(vector_col, lambda x: x.cast("double"))
        usable = F.forall(numbers, lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False))) & F.exists(numbers, lambda x: x != 0)
        rows = vectors.where(F.col(id_col).isNotNull() & usable).select(
            F.monotonically_increasing_id().alias("key"), F.col(id_col).cast("long").alias("id"),
            numbers.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"),
        )
        rows = tables.save(rows)
        squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
        extent = rows.agg(F.max(F.size("vector")).alias("width"), F.min(F.size("vector")).alias("least"), F.sqrt(F.max(squares)).alias("longest")).first()
        if extent["width"] is None:
            return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
        if extent["least"] < extent["width"]:
            filled = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(extent["width"]) - F.size("vector")))
            rows = rows.withColumn("vector", filled)
        hashes = PolytopeTables(extent["width"], extent["longest"] * (1 + 1e-12))
        probes = _needed_probes(rows, hashes, k)
        copies = Window.partitionBy("vector").orderBy("id")
        candidates = rows.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") <= k + 1)
        placed = tables.save(_in_tables(candidates, hashes, None))
        blocks = placed.groupBy("place").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int").alias("blocks"))
        blocks = F.broadcast(blocks)  # one row for each axis of each table
        held = placed.join(blocks, "place").withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
        asking = _in_tables(rows.where("is_query"), hashes, probes).join(blocks, "place")
        asking = asking.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        columns = ["key", "id", "vector", "place", "block"]
        both = held.select(*columns, F.lit(False).alias("is_query")).unionByName(asking.select(*columns, F.lit(True).alias("is_query")))
        found = _ranked(_search(both.repartition("place", "block").sortWithinPartitions("place", "block", "is_query"), k), k)
        return SharedTables(spark, "neighbours-result").save(found.select("query_id", "rank", F.col("id").alias("vec_id"), "score"))
