"""Exact top-k search by inner product, with candidates grouped by length.

Candidates of similar length form buckets, split into blocks that fit a task.  Scores
against the longest vectors give every query a threshold, so it visits only buckets long
enough to reach it.  In a block the threshold becomes a cosine threshold.  If that is low,
candidates are cut by length; if it is high, by ranges that the query's largest
coordinates allow.  What is left is verified with integer products.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from logloom.functions.storage import SharedTables

BLOCK_VECTORS = 8192
BUCKETS_PER_DOUBLING = 2
SEEDS = 1024  # longest vectors that give the first thresholds
FOCUS = 3  # coordinates used for pruning
STEEP = 0.75  # cosine threshold from which coordinates prune better than length
QUERY_BATCH = 256


def _matrix(vectors: list[list[int]], width: int) -> np.ndarray:
    """Vectors as rows, short ones filled up with zeros."""
    if all(len(v) == width for v in vectors):
        return np.array(vectors, dtype=np.int64).reshape(len(vectors), width)
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def _products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Integer inner products; in floating point where that is exact."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(candidates).max(initial=0))
    if largest * max(1, queries.shape[1]) < 2**53:
        return (queries.astype(np.float64) @ candidates.T.astype(np.float64)).astype(np.int64)
    return queries @ candidates.T


class _Block:
    """Candidates of one block, longest first."""

    def __init__(self, rows: list[dict], width: int):
        rows.sort(key=lambda r: -r["length"])
        self.keys = np.array([r["key"] for r in rows])
        self.ids = np.array([np.iinfo(np.int64).max if r["id"] is None else r["id"] for r in rows])
        self.vectors = _matrix([r["vector"] for r in rows], width)
        self.lengths = np.array([r["length"] for r in rows])
        self.unit = self.vectors / np.maximum(self.lengths, 1e-300)[:, None]

    def _by_coordinates(self, query: np.ndarray, length: float, cosine: float) -> np.ndarray:
        """Candidates that the query's largest coordinates leave possible."""
        unit = query / length
        left = np.arange(len(self.unit))
        for f in np.argsort(-np.abs(unit))[:FOCUS]:
            centre = unit[f] * cosine
            spread = np.sqrt(max(0.0, (1 - unit[f] ** 2) * (1 - cosine**2))) + 1e-6
            values = self.unit[left, f]
            # beyond the query's own coordinate the range is open on its side of the threshold cone
            low = -1.0 if unit[f] <= -cosine else centre - spread
            high = 1.0 if unit[f] >= cosine else centre + spread
            left = left[(values >= low) & (values <= high)]
        return left

    def search(self, queries: list[dict], k: int, width: int) -> Iterator[dict]:
        """The best `k` candidates of the block for each query that can still matter."""
        vectors = _matrix([q["vector"] for q in queries], width)
        by_length = []
        for i, q in enumerate(queries):
            reach = q["length"] * self.lengths[0]
            cosine = q["threshold"] / reach if q["threshold"] is not None and reach > 0 else -1.0
            if cosine >= STEEP:
                left = self._by_coordinates(vectors[i], q["length"], min(cosine, 1.0))
                yield from self._best(q, left, _products(vectors[i : i + 1], self.vectors[left])[0], k)
            else:
                by_length.append((i, self._long_enough(q)))
        if by_length:
            most = max(n for _, n in by_length)
            scores = _products(vectors[[i for i, _ in by_length]], self.vectors[:most])
            for (i, n), row in zip(by_length, scores, strict=True):
                yield from self._best(queries[i], np.arange(n), row[:n], k)

    def _long_enough(self, query: dict) -> int:
        if query["threshold"] is None or query["threshold"] <= 0:
            return len(self.lengths)
        return int(np.count_nonzero(self.lengths * query["length"] * (1 + 1e-9) >= query["threshold"]))

    def _best(self, query: dict, left: np.ndarray, scores: np.ndarray, k: int) -> Iterator[dict]:
        other = self.keys[left] != query["key"]
        left, scores = left[other], scores[other]
        if len(left) > 4 * k:  # keep everything that ties with the k-th best
            enough = scores >= np.partition(scores, -k)[-k]
            left, scores = left[enough], scores[enough]
        for at in np.lexsort((self.ids[left], -scores))[:k]:
            yield {"query": query["key"], "query_id": query["id"], "key": int(self.keys[left[at]]), "score": int(scores[at])}


def _integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, is_query: Column) -> DataFrame:
    """Valid vectors as integers with their lengths and a key for every row."""
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x.cast("double")))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * 256).cast("long"))
    rows = vectors.where(F.col(vector_col).isNotNull() & finite).select(
        F.monotonically_increasing_id().alias("key"),
        F.col(id_col).cast("long").alias("id"),
        whole.alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
    )
    square = F.aggregate("vector", F.lit(0.0), lambda sum_, x: sum_ + x.cast("double") * x.cast("double"))
    return rows.withColumn("length", F.sqrt(square))


def _bucket(length: Column) -> Column:
    return F.floor(F.log2(F.greatest(length, F.lit(1.0))) * BUCKETS_PER_DOUBLING).cast("int")


def _with_visits(queries: DataFrame, seeds: list[Row], buckets: list[Row], k: int, width: int) -> DataFrame:
    """Queries with a threshold, once for every block they have to visit."""
    block = _Block([s.asDict() for s in seeds], width)
    fields = [("threshold", pa.int64()), ("visits", pa.list_(pa.struct([("bucket", pa.int32()), ("block", pa.int32())])))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for start in range(0, len(rows), QUERY_BATCH):
                some = [r | {"threshold": None} for r in rows[start : start + QUERY_BATCH]]
                scores: dict[int, list[int]] = {}
                for hit in block.search(some, k, width):
                    scores.setdefault(hit["query"], []).append(hit["score"])
                for r in some:
                    best = scores.get(r["key"], [])
                    r["threshold"] = min(best) if len(best) == k else None
                    floor = r["threshold"] or 0
                    r["visits"] = [
                        {"bucket": b["bucket"], "block": i}
                        for b in buckets
                        if floor <= 0 or b["longest"] * r["length"] * (1 + 1e-9) >= floor
                        for i in range(b["blocks"])
                    ]
                schema = pa.schema([*batch.schema, *fields])
                yield pa.RecordBatch.from_pylist(some, schema)

    returns = "key long, id long, vector array<long>, length double, threshold long, visits array<struct<bucket:int,block:int>>"
    found = queries.select("key", "id", "vector", "length").mapInArrow(run, returns)
    return found.select("key", "id", "vector", "length", "threshold", F.explode("visits").alias("v")).select(
        "key", "id", "vector", "length", "threshold", "v.bucket", "v.block", F.lit(True).alias("is_query")
    )


def _search_blocks(rows: DataFrame, k: int, width: int) -> DataFrame:
    """Best `k` of every block for each of its queries.  Rows of a block lie together,
    candidates first: these are held, queries stream past them."""
    schema = pa.schema([("query", pa.int64()), ("query_id", pa.int64()), ("key", pa.int64()), ("score", pa.int64())])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                yield from batch.slice(start, 1024).to_pylist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = None, []
        for (_, is_query), group in groupby(records(batches), key=lambda r: ((r["bucket"], r["block"]), r["is_query"])):
            if not is_query:
                block = _Block(list(group), width)
                continue
            held = []
            for query in group:
                held.append(query)
                if len(held) == QUERY_BATCH:
                    yield pa.RecordBatch.from_pylist(list(block.search(held, k, width)), schema)
                    held = []
            if held:
                yield pa.RecordBatch.from_pylist(list(block.search(held, k, width)), schema)

    return rows.mapInArrow(run, "query long, query_id long, key long, score long")


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The `k` rows with the highest inner product for every query row: query_id, rank
    (from 1), vec_id and score, ties to the smaller id.

    Components count as whole numbers, floor(256 * x).  Queries are rows of `vectors` for
    which `is_query` holds; a query is never its own result, but a repeated row with the same
    id may be.  Null vectors and vectors that hold null or non-finite components take no
    part; missing trailing components count as zero.  Other columns are ignored.

    Per length bucket one summary row, and the `SEEDS` longest vectors, reach the driver."""
    with SharedTables(vectors.sparkSession, "top-k") as tables:
        rows = tables.save(_integer_vectors(vectors, id_col, vector_col, is_query))
        width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
        blocks = F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int")
        sized = rows.groupBy(_bucket(F.col("length")).alias("bucket")).agg(F.max("length").alias("longest"), blocks.alias("blocks"))
        buckets = sized.collect()
        seeds = rows.select("key", "id", "vector", "length").orderBy(F.desc("length"), "key").limit(SEEDS).collect()
        out = "query_id long, rank int, vec_id long, score long"
        if not seeds:
            return vectors.sparkSession.createDataFrame([], out)
        visits = _with_visits(rows.where("is_query"), seeds, buckets, k, width)
        counts = F.create_map(*[F.lit(x) for b in buckets for x in (b["bucket"], b["blocks"])])
        bucket = _bucket(F.col("length"))
        candidates = rows.select(
            "key", "id", "vector", "length", F.lit(None).cast("long").alias("threshold"),
            bucket.alias("bucket"), F.pmod(F.xxhash64("key"), counts[bucket]).cast("int").alias("block"), F.lit(False).alias("is_query"),
        )
        together = candidates.unionByName(visits).repartition("bucket", "block").sortWithinPartitions("bucket", "block", "is_query")
        best = _search_blocks(together, k, width)
        named = best.join(rows.select("key", F.col("id").alias("vec_id")), "key")
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"), "key")
        ranked = named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        return SharedTables(vectors.sparkSession, "top-k-result").save(ranked.select("query_id", "rank", "vec_id", "score"))
