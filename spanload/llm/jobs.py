"""The corpus operators on the tables of a folder, each a function ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanload.llm import (
    collocations,
    contamination,
    language,
    licenses,
    near_duplicates,
    packing,
    pages,
    quality,
    recurrent_lm,
    secrets,
    token_files,
)
from spanload.llm.tokens import vocabulary
from spanload.sources.tables import read_table
from spanload.workspace import new_location


def corpus_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Writes the corpus as token files and returns each document's place and checksum as read back."""
    path = new_location(spark, "token-files")
    token_files.write_token_files(read_table(spark, root, "documents"), path, vocabulary("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The corpus in training sequences of 2048 ids: each piece's place, with a checksum of its ids."""
    pieces = packing.pack(read_table(spark, root, "documents"), vocabulary("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from learning, by a checksum of its id; never for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from three quarters of those whose language is known."""
    docs = read_table(spark, root, "documents")
    dictionaries = language.learn_dictionaries(docs.where(~_held_out(4, 2)))
    guessed = docs.select("doc_id", _held_out(4, 2).alias("held_out"), language.identify(F.col("text"), dictionaries).alias("g"))
    return guessed.select("doc_id", "held_out", F.col("g.lang").alias("lang_pred"), "g.score", "g.margin", "g.accepted")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learnt from four fifths of the labels; 1 is predicted from a score of 0.3."""
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").where(~_held_out(5, 0))
    rated = docs.select("doc_id", _held_out(5, 0).alias("held_out"), quality.score(F.col("text"), quality.learn_ranking(docs, labels)).alias("score"))
    return rated.withColumn("predicted", (F.col("score") >= quality.CUTOFF_SCORE).cast("int"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, which items those
    are (as a checksum of their sorted ids), and whether that spoils the document."""
    docs, items = read_table(spark, root, "documents"), read_table(spark, root, "benchmark")
    found = contamination.find_passages(docs.select("doc_id", "text"), items, name="f")
    return found.select(
        "doc_id",
        "f.n_words",
        contamination.hit_words(F.col("f.runs")).alias("n_hit"),
        F.size("f.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("f.items", ","), 256).alias("items_sha256"),
        contamination.is_contaminated(F.col("f")).alias("contaminated"),
    )


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The secrets in every document: how many of each kind, and where, also as a checksum of the base kinds."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, secrets.record(docs))
    base = secrets.listed(F.filter("found", lambda f: f["kind"].isin("assign", "access", "hex")))
    return found.select(
        "doc_id",
        *[secrets.count_of(F.col("found"), kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(base, 256).alias("base_sha256"),
        secrets.listed(F.col("found")).alias("spans"),
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licence texts and notices that documents, or whole lines of them, consist of."""
    return licenses.find_licenses(read_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    found = read_table(spark, root, "pages").select("page_id", "url", pages.extract(F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to, named by its smallest doc_id."""
    return near_duplicates.duplicate_classes(read_table(spark, root, "documents"))


def language_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest collocations of each language, with the number of all its words as ``n``."""
    counts, words = collocations.count_phrases(read_table(spark, root, "documents"))
    found = collocations.collocations(counts).join(F.broadcast(words.withColumnRenamed("words", "n")), "lang")
    return found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """The log-likelihood of every document by a language model learnt from nine tenths of them."""
    docs = read_table(spark, root, "documents")
    model = recurrent_lm.learn_model(docs.where(~_held_out(10, 0)))
    scored = recurrent_lm.score(docs.withColumn("held_out", _held_out(10, 0)), model, keep=["doc_id", "held_out"])
    tokens = F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens")
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", tokens, "base_score", "score")
