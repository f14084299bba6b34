"""Jobs over the stored corpus tables, one per operator: each reads a whole table from
`tables_dir` and returns ids with digests and measures of what the operator made."""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm import alignment, bpe, language_id, license_scan, manifest, mixing, near_dedup, neighbours, secrets, sharding, topk
from logloom.sources.tables import read_table

SHARDS = 24


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches by inner product of every vector whose id 50 divides."""
    return topk.top_k(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible shuffle of all documents into 24 shards of equal row counts."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    placed = sharding.shuffle_into_shards(docs, SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a mix of 150% of all words takes each document, and into which shards, sources
    weighing 5, 2, 1 in turn."""
    mixed = mixing.mix_sources(read_table(spark, tables_dir, "documents"), weights=(5, 2, 1), share=1.5)
    taken = (F.col("size") * F.size("draws")).alias("taken")
    shards = F.transform("draws", lambda d: d["shard"]).alias("shards")
    return mixed.select("doc_id", "size", "source_size", "target", taken, shards)


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of all documents' token ids and of the text they decode to."""
    definition = bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = bpe.decode(bpe.encode(docs, definition).drop("text"), definition)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(bpe.joined_ids(F.col("token_ids")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, at 85% of common 5-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents"))


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents: counts and places of pattern matches, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, secrets.train(secrets.sample_texts(docs))).select("doc_id", "secrets")
    fixed = F.filter("secrets", lambda s: s["kind"] != "tagged")
    kinds = F.transform("secrets", lambda s: s["kind"])
    return found.select(
        "doc_id",
        *[(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(secrets.spans_text(fixed), 256).alias("base_sha256"),
        secrets.spans_text(F.col("secrets")).alias("spans"),
    )


def find_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in all documents."""
    found = license_scan.scan_licences(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.drop("text")


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from those whose id hash leaves another remainder
    than 2 by 4; the rest is held out to measure accuracy."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = language_id.train(language_id.sample_labelled(docs.where(~held_out)))
    found = language_id.identify_languages(docs.withColumn("held_out", held_out).drop("lang"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def align_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in all documents, and how common their links are."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = alignment.align_tokens(docs, bpe.read_definition(os.path.join(folder, "byte_bpe_50k.json")), model)
    digest = F.when(F.col("alignment.groups") == "", "").otherwise(F.sha2("alignment.groups", 256))
    rows = found.select("doc_id", *[f"alignment.{c}" for c in ("n_a", "n_b", "n_groups", "n_links", "links")], digest.alias("groups_sha256"))
    return alignment.weigh_links(rows)


def prove_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle manifest of all documents by language, checked after every third text was folded to
    lower case on purpose."""
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    docs = read_table(spark, tables_dir, "documents").select(*fields)
    folded = F.translate("text", ascii_uppercase, ascii_lowercase)
    altered = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, F.lit(False))
    before = F.concat(*[manifest.field_text(F.col(c)) for c in fields[:-1]])
    leaf = F.sha2(F.concat(before, manifest.field_text(F.col("text"))), 256)
    now = F.when(altered & F.col("text").isNotNull(), F.sha2(F.concat(before, manifest.field_text(folded)), 256))
    leaves = docs.select("doc_id", "lang", leaf.alias("leaf"), now.alias("altered_leaf"))
    proven = manifest.build_manifest(leaves, "lang", "doc_id")
    proven = proven.withColumn("folded_root", manifest.fold(F.coalesce("altered_leaf", "leaf"), F.col("path")))
    proof = F.sha2(manifest.proof_text(F.col("path")), 256).alias("proof_sha256")
    return proven.select("doc_id", "leaf", "subroot", "root", proof, "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def find_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty nearest vectors found for every vector whose id 20 divides."""
    return neighbours.nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
