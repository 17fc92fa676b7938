"""From raw documents to packed training sequences, one stage after another.

Each stage takes the documents that the stage before it kept. All but the last
return the columns of ``documents``; the last returns where each piece of each
document lies in the packed sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingflow.llm import jaccard, jobs, language_id, mixing, packing, quality_rules
from filingflow.llm.words import bound_batches
from filingflow.sources.tables import new_run_dir, read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents near enough to a language; those without a language take the one found."""
    bound_batches(spark)
    found = docs.withColumn("__found", language_id.identify(F.col("text"), language_id.fit(docs))).where("not __found.rejected")
    return found.withColumn("lang", F.coalesce("lang", "__found.lang")).select(*docs.columns)


def good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that fail no quality rule."""
    bound_batches(spark)
    return quality_rules.rule_ledger(docs, ledger="__ledger").where(quality_rules.passes("v1", F.col("__ledger.failures"))).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep exactly one row, one with the smallest id, of each group of near-duplicates.

    Rows of equal id are one document, and one of them is kept. Rows without an id belong to no group and all stay.
    """
    bound_batches(spark)
    rows = jaccard.near_duplicates(docs).groupBy("doc_id", "component_id").agg(F.count("*").alias("rows")).checkpoint()
    repeated = rows.where("doc_id = component_id and rows > 1").select("doc_id")
    kept = docs.join(rows.where("doc_id != component_id or rows > 1").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    if repeated.isEmpty():  # spares a second pass over the texts
        return kept
    return kept.unionByName(docs.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"]))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for; some not at all."""
    sizes = docs.select("doc_id", "source", jobs.word_count("text").alias("size"))
    mix = mixing.mix(sizes, "doc_id", "source", "size", jobs.MIX_WEIGHTS, jobs.MIX_SHARE, jobs.MIX_MOST)
    copies = mix.where("copies > 0").groupBy(F.col("doc_id").alias("__of")).agg(F.max("copies").alias("__copies"))
    taken = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("__of")))
    return taken.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of at most 4096 tokens."""
    bound_batches(spark)
    return packing.pack(docs, jobs.vocabulary())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", known_languages),
    ("quality rules", good_texts),
    ("near-duplicates", without_near_duplicates),
    ("source mixing", mixed_sources),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, each stored before the next begins."""
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = new_run_dir(spark, f"pipeline-{number}")
        stage(spark, docs, sf_dir).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
