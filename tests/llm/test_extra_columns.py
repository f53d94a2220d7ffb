"""Input columns named like the helper columns of an operator come back unchanged."""

import pytest
from pyspark.sql import functions as F

from shelfspark.llm.line_templates import drop_recurring_lines
from shelfspark.llm.mixing import mixed_documents
from shelfspark.llm.simhash import one_of_each_group

NAMES = ["_id", "_hash", "_key", "_Turn", "_places", "cuts", "_cuts", "times", "start", "size", "leaf", "print", "c", "root"]
# Made-up texts: a line and a whole text that two documents share, and texts without words.
TEXTS = ["one line\nread more here", "another line\nread more here", "the same few words again", "the same few words again", "", None]


@pytest.fixture(scope="module")
def documents(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("source", F.lit("web"))
    return rows.select("*", *[F.concat(F.lit(f"{name} "), "doc_id").alias(name) for name in NAMES])


@pytest.mark.parametrize(
    "operator, ids",
    [(mixed_documents, {0, 1, 2, 3}), (drop_recurring_lines, {0, 1, 2, 3, 4, 5}), (one_of_each_group, {0, 1, 2, 4})],
)
def test_extra_columns_stay(documents, operator, ids):
    out = operator(documents)
    assert out.columns[: len(documents.columns)] == documents.columns
    rows = out.collect()
    assert {r.doc_id for r in rows} == ids
    assert all(r[name] == f"{name} {r.doc_id}" for r in rows for name in NAMES)
    assert operator(documents.limit(0)).collect() == []
