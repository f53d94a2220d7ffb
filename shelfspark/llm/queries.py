"""The training-data operators over whole tables of a folder, ``<folder>/<table>.parquet``.

Each function takes a session and the folder and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.exact_search import largest_inner_products
from shelfspark.llm.kdtree_search import nearest_neighbours
from shelfspark.llm.line_templates import drop_recurring_lines
from shelfspark.llm.mixing import mix_sources
from shelfspark.llm.personal_data import KINDS, personal_data
from shelfspark.llm.pieces import decode_documents, encode_documents
from shelfspark.llm.quality import KEEP_FROM, score_documents
from shelfspark.llm.repeats import drop_repeated_passages
from shelfspark.llm.simhash import near_duplicates
from shelfspark.llm.toxicity import FLAG_FROM, score_toxicity
from shelfspark.llm.url_filter import judge_urls
from shelfspark.llm.vectors import usable_vectors


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 largest integer inner products for every 50th vector, components scaled by 256 and floored."""
    vectors = usable_vectors(_read(spark, folder, "embeddings"))
    scaled = vectors.withColumn("vector", F.transform("vector", lambda x: F.floor(x * 256)))
    return largest_inner_products(scaled.where("vec_id % 50 = 0"), scaled, 5)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words in and removed from each document, and a digest of what stays, after passage dedup."""
    kept = drop_repeated_passages(_read(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """About the 10 nearest neighbours of every 100th vector; zero vectors take no part."""
    vectors = usable_vectors(_read(spark, folder, "embeddings")).where(F.exists("vector", lambda x: x != 0))
    return nearest_neighbours(vectors.where("vec_id % 100 = 0"), vectors, 10)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(_read(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    return judge_urls(_read(spark, folder, "pages").select("page_id", "url"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    decoded = decode_documents(encode_documents(_read(spark, folder, "documents").select("doc_id", "text")))
    exact = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), "tokens", exact.alias("exact"))


def _part(parts: int) -> Column:
    """Number of the part, below ``parts``, that a document falls into by a checksum of its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts


def _apart() -> Column:
    """Whether a document is kept apart to test quality models on."""
    return _part(5) == 0


def trusted_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The labels that models may learn from."""
    return _read(spark, folder, "labels").where(~_apart())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether it is kept apart for tests."""
    scores = score_documents(_read(spark, folder, "documents"), trusted_labels(spark, folder))
    return scores.select("doc_id", _apart().alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, and whether it is kept apart for tests."""
    apart = _part(3) == 1
    scores = score_toxicity(_read(spark, folder, "documents"), _read(spark, folder, "labels").where(~apart))
    return scores.select("doc_id", apart.alias("held_out"), "score", (F.col("score") >= FLAG_FROM).cast("int").alias("predicted"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of personal data in every document."""
    place = lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
    plain = F.filter("found", lambda x: x["plain"])
    count = lambda kind: F.size(F.filter(plain, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    places = F.array_join(F.transform(plain, place), ",")
    return personal_data(_read(spark, folder, "documents")).select(
        "doc_id", *map(count, KINDS), F.sha2(places, 256).alias("base_sha256"), F.array_join(F.transform("found", place), ",").alias("spans")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every document."""
    return mix_sources(_read(spark, folder, "documents"))


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines in and dropped from each document, and its text without them."""
    return drop_recurring_lines(_read(spark, folder, "documents").select("doc_id", "text"))
