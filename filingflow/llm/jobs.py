"""The operators of this package as jobs over stored tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingflow.llm import (
    collision_search, curve_shards, html_text, impact_grid, jaccard, language_id, mixing, packing, quality_model,
    quality_rules, vector_links,
)
from filingflow.llm.licenses import scan_licences
from filingflow.llm.words import bound_batches
from filingflow.sources.tables import new_run_dir, read_table


#: Weights of the sources in turn, the mix's share of all words, and how often a document may occur.
MIX_WEIGHTS, MIX_SHARE, MIX_MOST = [3.0, 1.0, 2.0], 1.5, 2.0


def vocabulary() -> str:
    """Path of the vocabulary with word ends in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def _fold(key: str, folds: int) -> Column:
    """A row's fold, from the CRC-32 of its key's text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def language_identification(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labels of three folds in four."""
    bound_batches(spark)
    docs = read_table(spark, folder, "documents")
    held_out = _fold("doc_id", 4) == 2
    model = language_id.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.identify(F.col("text"), model).alias("r"))
    return found.select("doc_id", "held_out", F.col("r.lang").alias("lang_pred"), "r.score", "r.rejected")


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failure bits and verdict of the quality rules for every document."""
    bound_batches(spark)
    docs = quality_rules.rule_ledger(read_table(spark, folder, "documents").select("doc_id", "text"))
    failures = F.col("ledger.failures")
    return docs.select(
        "doc_id", *[f"ledger.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        (~quality_rules.passes("base", failures)).alias("base_failed"),
        quality_rules.passes("v1", failures).alias("kept"), failures.alias("failures"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies when all are packed into sequences of 4096 tokens."""
    bound_batches(spark)
    return packing.pack(read_table(spark, folder, "documents").select("doc_id", "text"), vocabulary())


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, without menus, adverts, comments and the like."""
    bound_batches(spark)
    pages = read_table(spark, folder, "pages")
    found = pages.select("page_id", "url", html_text.extract(F.col("html"), html_text.learn_weights(pages)).alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("bigint"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of equal row counts, along a curve through source, language, size and id."""
    docs = read_table(spark, folder, "documents")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), "source", "lang")
    placed = curve_shards.curve_shards(rows, ["source", "lang", "size", "doc_id"], "doc_id", 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, at weights 3, 1 and 2 in turn."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", word_count("text").alias("size"))
    taken = mixing.mix(docs, "doc_id", "source", "size", MIX_WEIGHTS, MIX_SHARE, MIX_MOST)
    return taken.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality, learned from two folds in three of the labels."""
    bound_batches(spark)
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    vectors = quality_model.word_vectors(docs.select("text"))
    path = new_run_dir(spark, "document-features")
    docs.select("doc_id", quality_model.document_features(F.col("text"), vectors).alias("features")).write.mode("overwrite").parquet(path)
    features, held_out = spark.read.parquet(path), _fold("doc_id", 3) == 1
    network = quality_model.fit(features, labels.where(~held_out).select("doc_id", F.col("quality").alias("label")), "doc_id")
    scored = features.select("doc_id", held_out.alias("held_out"), quality_model.score(F.col("features"), network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles are nearly the same."""
    bound_batches(spark)
    return jaccard.near_duplicates(read_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of the same label linked at a cosine of 0.93 or more; one of each group is kept."""
    found = vector_links.linked_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding", "label", 0.93)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth embedding, by its id, the 20 others with the greatest inner product."""
    rows = read_table(spark, folder, "embeddings")
    return collision_search.nearest_vectors(rows, rows.where("vec_id % 20 = 0"), "vec_id", "embedding", 20)


def documents_by_item(spark: SparkSession, folder: str) -> DataFrame:
    """For every benchmark item, the ten documents that share the most telling terms with it."""
    bound_batches(spark)
    return impact_grid.ranked_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence of every document: the one that its text states, or else that of the nearest folder above it with a licence file.

    A document lies in the folder of its source, under its id. One without a source inherits nothing.
    """
    bound_batches(spark)
    path = F.concat("source", F.lit("/"), F.col("doc_id").cast("string"))
    docs = read_table(spark, folder, "documents").select("doc_id", path.alias("path"), "text")
    return scan_licences(docs, key="doc_id").select("doc_id", "licence", "score", "origin")
