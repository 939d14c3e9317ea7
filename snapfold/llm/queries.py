"""The operators applied to the tables of a folder, each as f(spark, folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfold import storage
from snapfold.llm import (
    decontaminate,
    fingerprints,
    language,
    licenses,
    line_rules,
    packing,
    phrases,
    quality,
    shards,
    simhash,
    toxicity,
    urls,
    whitening,
)
from snapfold.llm.text import training_rows

# Longest rule wins; a rule is a host (with its subdomains) and the start of a path.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones that are not held out."""
    docs = table(spark, folder, "documents")
    model = quality.fit_quality(docs, table(spark, folder, "labels"))
    scored = docs.select("doc_id", (~training_rows(docs)).alias("held_out"), quality.quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: probability, expected severity (0 to 2) and verdict."""
    docs = table(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, table(spark, folder, "labels"))
    scored = docs.select("doc_id", (~training_rows(docs)).alias("held_out"), toxicity.toxicity(model, F.col("text")).alias("found"))
    return scored.select("doc_id", "held_out", "found.severity", F.col("found.toxic").alias("score"), (F.col("found.toxic") >= 0.5).cast("int").alias("predicted"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names, with the passages that name them."""
    docs = table(spark, folder, "documents")
    found = docs.select("doc_id", licenses.find_licenses(F.col("text")).alias("notices"))
    return found.select("doc_id", F.array_sort(F.array_distinct("notices.license")).alias("licenses"), "notices")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    judged = urls.filter_urls(table(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "judged.host", "judged.path", "judged.rule", "judged.verdict", "judged.score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document piece in sequences of at most 2048 tokens."""
    return pack_documents(table(spark, folder, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    pieces = packing.token_pieces(docs, packing.read_tokenizer())
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token shards in training order; returns every record's place."""
    found = shards.records(table(spark, folder, "documents"), packing.read_tokenizer())
    return shards.write_shards(found, f"{storage.new_run_folder(spark, 'shards')}/data")


def text_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, compared with an edited version and the next document."""
    return fingerprints.compare_with_next(table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash and group of near copies of every document."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    found = decontaminate.find_passages(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "hits.n_words",
        "hits.n_hit",
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "hits.items"), 256).alias("items_sha256"),
        (F.col("hits.n_hit") > 0).alias("contaminated"),
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the ones that are not held out."""
    docs = table(spark, folder, "documents")
    net = language.fit_language(docs.where(training_rows(docs)).select("doc_id", "text", "lang"))
    found = docs.select("doc_id", (~training_rows(docs)).alias("held_out"), language.language(net, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on its first 32 principal components, one row per component."""
    rows = table(spark, folder, "embeddings").select("vec_id", "embedding")
    model = whitening.fit_whitening(rows, components=32)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    explained = F.array(*[F.lit(float(e / model.trace)) for e in model.eigenvalues]).cast("array<double>")
    found = rows.select("vec_id", whitening.whiten(model, F.col("embedding")).alias("w")).where("w is not null")
    return found.select("vec_id", "w.deviation", F.posexplode("w.whitened").alias("i", "whitened")).select(
        "vec_id",
        (F.col("i") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("i")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, base rules and verdict for every document, with lines judged by a field learned from labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    field = line_rules.fit_lines(docs, table(spark, folder, "labels"))
    return line_rules.apply_rules(docs, field).select("doc_id", "rules.*")


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.mine_phrases(table(spark, folder, "documents"))
