"""Corpus preparation: from raw documents to packed training sequences.

Each stage takes (spark, docs, folder), works on everything the stage before
kept, and returns the documents that remain. The last one returns where every
document piece lies in the training sequences. ``folder`` holds the tables that
stages learn from: labels, documents and benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfold import storage
from snapfold.llm import decontaminate, language, queries, simhash, toxicity
from snapfold.llm.text import training_rows


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that are more likely clean than toxic."""
    model = toxicity.fit_toxicity(docs, queries.table(spark, folder, "labels"))
    return docs.withColumn("_found", toxicity.toxicity(model, F.col("text"))).where("_found.toxic < 0.5").drop("_found")


def drop_unknown_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that have a language, that is, texts with a letter.

    Texts in a language that the network has not learned stay, and so do all
    texts with a letter where no row has a language to learn from.
    """
    net = language.fit_language(docs.where(training_rows(docs)).select("doc_id", "text", "lang"))
    if not net.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.withColumn("_found", language.language(net, F.col("text"))).where("_found.lang != 'und'").drop("_found")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near copies: the one with the smallest id.

    Rows are told apart by a number stored with them. So of rows that share an
    id and a text one stays, and rows without an id take part; they come last.
    """
    path = f"{storage.new_run_folder(spark, 'numbered')}/documents"
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path)
    found = simhash.near_duplicates(numbered, key="_row").join(numbered.select("_row", "doc_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row"))
    keep = found.groupBy("component_id").agg(first.alias("first")).select("first._row")
    return numbered.join(keep, "_row", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that repeat no passage of a benchmark item."""
    found = decontaminate.find_passages(docs, queries.table(spark, folder, "benchmark"), out="_hits")
    return found.where("_hits.n_hit = 0").drop("_hits")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of at most 2048 tokens."""
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each writes Parquet that the next one reads."""
    root = storage.new_run_folder(spark, "corpus")
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
