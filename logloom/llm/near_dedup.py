"""Near-duplicate documents by similarity sketches, banding and exact verification.

1. Every text becomes a set of word shingles and a sketch of fixed size.  The sketch fills
   its coordinates in rounds of hashed placements; after as many random rounds as there are
   coordinates, each one still empty gets a round of its own, so none stays empty.
2. Exact copies collapse into one representative.  Representatives that agree in a band of
   their sketches belong to one family (a component of the graph of shared bands).
3. A family's texts meet in one task, or in pairs of blocks if there are many, and links
   are confirmed on the full shingle sets.  Components of confirmed links are the groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.storage import SharedTables
from logloom.llm.components import connected_components
from logloom.llm.pieces import sending_small_batches, text_slices

SHINGLE_WORDS = 5
SKETCH = 384
MISSED = 3e-7  # accepted chance that a pair at the threshold shares no band
BLOCK_TEXTS, BLOCK_SHINGLES = 1000, 1_000_000

_RANDOM = np.random.default_rng(5)
_SEEDS = _RANDOM.integers(0, 2**63, 2 * SKETCH, dtype=np.uint64)
_WEIGHTS = _RANDOM.integers(0, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_EMPTY = np.uint64(2**64 - 1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def shingle_set(words: list[bytes]) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct 5-word shingles; a shorter text is one shingle."""
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    sums = np.full(n, min(len(words), SHINGLE_WORDS), np.uint64)
    for k in range(min(len(words), SHINGLE_WORDS)):
        sums += _mix(hashes[k : k + n]) * _WEIGHTS[k]
    return np.unique(_mix(sums))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """One byte for each of `SKETCH` coordinates; two texts agree in a share of them that
    estimates the similarity of their sets."""
    best = np.full(SKETCH, _EMPTY)

    def place(rounds: np.ndarray, bins: np.ndarray | None) -> None:
        x = _mix(shingles[None, :] ^ _SEEDS[rounds][:, None])
        keys = (rounds.astype(np.uint64)[:, None] << np.uint64(32)) | (x & np.uint64(0xFFFFFFFF))
        if bins is None:  # each shingle falls into a random coordinate
            np.minimum.at(best, (((x >> np.uint64(32)) * np.uint64(SKETCH)) >> np.uint64(32)).ravel(), keys.ravel())
        else:
            best[bins] = keys.min(1)

    start, step = 0, min(SKETCH, 6 * SKETCH // len(shingles) + 1)
    while start < SKETCH and (best == _EMPTY).any():
        place(np.arange(start, min(start + step, SKETCH)), None)
        start += step
    if len(left := np.flatnonzero(best == _EMPTY)):
        place(SKETCH + left, left)
    return (best & np.uint64(0xFF)).astype(np.uint8)


def band_rows(percent: int) -> int:
    """The most coordinates a band may have for a pair of `percent` similarity to share one
    of the sketch's bands, but for a chance of `MISSED`.  Longer bands join fewer other texts."""
    agree = percent / 100 + (1 - percent / 100) / 256  # other coordinates share their byte by chance
    fitting = (n for n in range(SKETCH, 1, -1) if (1 - agree**n) ** (SKETCH // n) <= MISSED)
    return next(fitting, 1)


def _slack(percent: int) -> float:
    """How far below `percent` the similarity estimated from sketches may lie: 5.5 standard deviations."""
    return 5.5 * math.sqrt(percent / 100 * (1 - percent / 100) / SKETCH)


def _words(text: bytes) -> list[bytes]:
    return text.lower().split()  # on bytes both know ASCII letters and white space only


def _sketched(text: Column) -> Column:
    """Struct of a text: `n` shingles, `copy` (a digest of its words) and `sketch`."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            counts, copies, sketches = [], [], []
            for some in text_slices(texts):
                for text in some:
                    words = _words(text)
                    shingles = shingle_set(words)
                    counts.append(len(shingles))
                    copies.append(xxhash.xxh3_128_digest(b" ".join(words)))
                    sketches.append(sketch(shingles).tobytes() if words else None)
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(copies, pa.binary()), pa.array(sketches, pa.binary())],
                ["n", "copy", "sketch"],
            )

    return F.arrow_udf(run, "struct<n:long,copy:binary,sketch:binary>")(text.cast("binary"))


def _families(texts: DataFrame, rows: int, tables: SharedTables) -> DataFrame:
    """(node, root) of the texts (node, sketch) that share a band of `rows` coordinates with another."""
    band = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(SKETCH // rows - 1)), lambda b: F.substring("sketch", b * rows + 1, F.lit(rows))))
    bands = texts.select("node", band.alias("at", "band")).select("node", F.xxhash64("at", "band").alias("bucket"))
    least = bands.groupBy("bucket").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first != last")
    shared = bands.join(least.select("bucket", "first"), "bucket")
    return connected_components(shared.select(F.col("node").alias("a"), F.col("first").alias("b")), tables)


def _blocks(families: DataFrame, texts: DataFrame) -> DataFrame:
    """Which pairs of blocks of its family each node takes part in: family, i, j, side.

    A family of up to `BLOCK_TEXTS` texts and `BLOCK_SHINGLES` shingles is one block."""
    members = families.union(families.select(F.col("root").alias("node"), "root").distinct())
    members = members.join(texts.select("node", "n"), "node")
    sizes = members.groupBy("root").agg(F.count(F.lit(1)).alias("texts"), F.sum("n").alias("shingles"))
    blocks = F.ceil(F.greatest(F.col("texts") / BLOCK_TEXTS, F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    placed = members.join(sizes.select("root", blocks.alias("blocks")), "root")
    placed = placed.withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    pairs = placed.select("node", "root", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    return pairs.select("node", F.col("root").alias("family"), F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own")


def _links(nodes: list[int], sides: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the confirmed links among the texts of one pair of blocks.

    Pairs whose sketches or sizes rule a link out, and pairs already joined, are not compared."""
    parent = list(range(len(nodes)))

    def find(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    sketches = np.stack([sketch(s) for s in sets])
    sizes, side = np.array([len(s) for s in sets]), np.array(sides)
    mixed = len(set(sides)) > 1
    found = []
    for i in range(1, len(nodes)):
        likeness = np.count_nonzero(sketches[:i] == sketches[i], axis=1) / SKETCH
        likely = likeness >= percent / 100 - _slack(percent)
        likely &= 100 * np.minimum(sizes[:i], sizes[i]) >= percent * np.maximum(sizes[:i], sizes[i])
        if mixed:
            likely &= side[:i] != side[i]
        near = np.flatnonzero(likely)
        for j in near[np.argsort(-likeness[near], kind="stable")]:
            a, b = find(i), find(int(j))
            if a == b:
                continue
            small, large = (sets[i], sets[j]) if sizes[i] < sizes[j] else (sets[j], sets[i])
            at = np.minimum(large.searchsorted(small), len(large) - 1)
            common = int(np.count_nonzero(large[at] == small))
            if 100 * common >= percent * (len(small) + len(large) - common):
                parent[a] = b
                found.append((nodes[i], nodes[int(j)]))
    return found


def _verified(grouped: DataFrame, percent: int) -> DataFrame:
    """Confirmed links (a, b) among rows that share family, i and j and lie together."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            keys = batch.select(["family", "i", "j"]).to_pylist()
            for k, node, own, text in zip(keys, batch["node"].to_pylist(), batch["own"].to_pylist(), batch["text"], strict=True):
                yield tuple(k.values()), node, own, shingle_set(_words(text.as_buffer().to_pybytes()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(rows(batches), key=lambda r: r[0]):
            _, nodes, sides, sets = zip(*group, strict=True)
            links = _links(list(nodes), list(sides), list(sets), percent)
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links, strict=True)], schema=schema)

    return grouped.mapInArrow(run, "a long, b long")


def _version_links(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) from every doc_id that has several texts to the node of each."""
    worded = rows.where("n > 0 and doc_id is not null").select("doc_id", "copy")
    text = F.xxhash64("copy")
    several = worded.groupBy("doc_id").agg(F.min(text).alias("least"), F.max(text).alias("most")).where("least != most")
    versions = worded.join(several.select("doc_id"), "doc_id").join(texts.select("copy", "node"), "copy")
    return versions.select(F.col("doc_id").alias("a"), F.col("node").alias("b"))


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Groups of near-duplicate documents: doc_id, `n_shingles`, `component_id` and `kept`.

    Two documents are linked when their sets of distinct 5-word shingles (A-Z lower-cased)
    share at least `percent` of their union; a group is everything reachable over links and
    is named by its smallest doc_id, whose document is `kept`.  A text of fewer than five
    words is one shingle.  Null texts and texts without words have no shingles and link with
    nothing, and so do rows without doc_id (their component is null; they are kept).  Rows
    that repeat a doc_id are versions of one document: it has the links of all of them.

    A pair at the threshold shares no band, and may so be missed, with a chance of at most 3
    in 10 million; above it the chance is smaller.  Every link used is confirmed on the full sets."""
    with SharedTables(docs.sparkSession, "near-duplicates") as tables, sending_small_batches(docs.sparkSession):
        coded = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _sketched(F.col("text")).alias("s"))
        rows = tables.save(coded.select("doc_id", "s.*"))
        copies = rows.where("n > 0 and doc_id is not null").groupBy("copy")
        texts = tables.save(copies.agg(F.min("doc_id").alias("node"), F.first("n").alias("n"), F.first("sketch").alias("sketch")))
        places = _blocks(_families(texts, band_rows(percent), tables), texts)
        located = places.join(docs.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("binary").alias("text")), "node")
        located = located.where(F.col("text").isNotNull()).repartition("family", "i", "j")
        links = _verified(located.sortWithinPartitions("family", "i", "j", "node"), percent)
        groups = connected_components(links.union(_version_links(rows, texts)), tables)
        of_copy = texts.join(groups, "node", "left").select("copy", F.coalesce("root", "node").alias("component_id"))
        found = rows.select("doc_id", "n", "copy").join(of_copy, "copy", "left")
        component = F.when((F.col("n") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id"))
        result = found.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))
        result = result.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
        return SharedTables(docs.sparkSession, "near-duplicate-groups").save(result)
