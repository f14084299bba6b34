"""From stored documents to training tokens.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; all but the last return the
columns of `documents`.  `run` writes every stage's result as Parquet and reads it again as
the next one's input, so a lost executor never costs more than the stage it works on.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.functions.storage import table_path
from logloom.llm import bpe, language_id, mixing, near_dedup, secrets
from logloom.llm.pieces import use_small_batches
from logloom.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
WEIGHTS = (5, 2, 1)
NEAR_PERCENT = 80


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set `lang` to the predicted language; texts without a letter, and null ones, go.

    The model learns from the labelled documents of the input.  If there are none, every
    document with letters stays and keeps its null label."""
    use_small_batches(spark)
    model = language_id.train(language_id.sample_labelled(docs))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}")).select(*COLUMNS)
    found = language_id.identify_languages(docs.select(*COLUMNS), model).where(F.col("lang_pred") != language_id.UNKNOWN)
    return found.withColumn("lang", F.col("lang_pred")).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group, once.

    Documents are near duplicates from `NEAR_PERCENT` of common shingles on."""
    gone = near_dedup.near_duplicates(docs, NEAR_PERCENT).where("not kept").select("doc_id").distinct()
    left = docs.select(*COLUMNS).join(gone, "doc_id", "left_anti")
    versions = Window.partitionBy("doc_id").orderBy(F.xxhash64(*COLUMNS))
    left = left.withColumn("_version", F.row_number().over(versions))
    return left.where((F.col("_version") == 1) | F.col("doc_id").isNull()).select(*COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret by a mark; all documents stay."""
    use_small_batches(spark)
    model = secrets.train(secrets.sample_texts(docs))
    clean = secrets.find_secrets(docs.select(*COLUMNS), model, mark="[secret]")
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A mix of as many words as there are, sources weighing 5, 2, 1 in turn: small sources
    with large weights come twice, large ones with small weights in part."""
    return mixing.mixed_rows(mixing.mix_sources(docs.select(*COLUMNS), WEIGHTS)).select(*COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text in the mix."""
    use_small_batches(spark)
    definition = bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    coded = bpe.encode(docs.select("doc_id", "lang", "source", "text"), definition).drop("text")
    return coded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mix", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents.  Their tables stay, in a new folder for each run."""
    docs = read_table(spark, sf_dir, "documents")
    folder = table_path(spark, f"corpus-{uuid.uuid4().hex}")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(os.path.join(folder, name))
        docs = spark.read.parquet(os.path.join(folder, name))
    return docs
