"""Turn raw documents into token ids for training, in stages that each write Parquet.

Documents that score low for quality go first, then lines that recur across documents,
then all but one document of each near-duplicate group.  The rest is mixed to the
sources' target weights and encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.line_templates import drop_recurring_lines
from shelfspark.llm.mixing import mixed_documents
from shelfspark.llm.pieces import encode_documents
from shelfspark.llm.quality import keep_good
from shelfspark.llm.queries import trusted_labels
from shelfspark.llm.simhash import one_of_each_group
from shelfspark.session import work_dir


def _with_length(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the length of the changed texts where they have one."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return keep_good(docs, trusted_labels(spark, sf_dir))


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines whose template an earlier document has; documents stay, even without lines."""
    return _with_length(drop_recurring_lines(docs), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return one_of_each_group(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take words from each source up to its target; each run of adjacent words comes in its own row."""
    return _with_length(mixed_documents(docs), docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    return encode_documents(docs).select("doc_id", "source", F.size("tokens").alias("n_tokens"), "tokens")


STAGES = [
    ("quality", filter_quality),
    ("lines", drop_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, and return the tokens."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
