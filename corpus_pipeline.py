"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept and returns them with the same
columns; the last returns sequences. Between stages the documents are written to the
session's shared folder, so a lost executor costs part of a stage and never the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanload.llm import contamination, language, near_duplicates, packing, secrets
from spanload.llm.tokens import vocabulary
from spanload.sources.tables import read_table
from spanload.workspace import new_location


def _unused(docs: DataFrame, name: str) -> str:
    """A column name that the documents don't have."""
    while name in docs.columns:
        name += "_"
    return name


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose language can't be told: nulls, texts without letters, and those
    that no language's dictionary compresses clearly better than the others."""
    return docs.where(language.identify(F.col("text"), language.learn_dictionaries(docs))["accepted"])


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each class of near-duplicates. Rows that share
    an id stay or go together, and so do those without one."""
    classes = near_duplicates.duplicate_classes(docs)
    kept = classes.where(F.col("doc_id").eqNullSafe(F.col("class_id"))).select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which at least one word in twenty lies in a passage of a benchmark item.
    Null and empty texts have no words and stay, whatever their ids."""
    name = _unused(docs, "passages")
    found = contamination.find_passages(docs, read_table(spark, sf_dir, "benchmark"), name=name)
    return found.where(~contamination.is_contaminated(F.col(name))).drop(name)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps every document, with a mask in place of each secret and its length brought up to date.
    Null texts stay null, and repeated ids are no matter."""
    name = _unused(docs, "secrets")
    found = secrets.find_secrets(docs, secrets.record(docs), name=name)
    masked = found.withColumn("text", secrets.redact(F.col("text"), F.col(name)))
    return masked.withColumn("n_chars", F.when(F.size(name) > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).drop(name)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The ids of all documents, packed into sequences of 2048. A null text counts as empty, so
    its document holds its end id alone."""
    return packing.pack(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder and returns the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_location(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
