"""Loads that continue on one stored catalog, and the versions they leave behind."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from shelfspark.plans import loads
from shelfspark.tables import commit_tables, read_current, read_version, version_folders, versions


def rows(df):
    return sorted(map(repr, df.collect()))


def test_versions_keep_other_tables_without_copying(spark, tmp_path):
    root, some = str(tmp_path), lambda *values: spark.createDataFrame([(v,) for v in values], "x int")
    first = commit_tables(root, {"a": some(1), "b": some(2)})
    second = commit_tables(root, {"a": some(3)}, {"log": some(4)})
    commit_tables(root, {}, {"log": some(5)})
    assert [rows(read_current(spark, root, t)) for t in ("a", "b", "log")] == [["Row(x=3)"], ["Row(x=2)"], ["Row(x=4)", "Row(x=5)"]]
    assert rows(read_version(spark, first, "a")) == ["Row(x=1)"] and rows(read_version(spark, second, "log")) == ["Row(x=4)"]
    assert version_folders(spark, second)["b"] == [f"{first}/b"] and len(versions(spark, root)) == 3
    with pytest.raises(FileNotFoundError):
        read_version(spark, first, "log")


def test_failed_commit_leaves_the_last_version(spark, tmp_path):
    root, good = str(tmp_path), spark.range(3)
    commit_tables(root, {"a": good})
    with pytest.raises(Exception, match="broken"):
        commit_tables(root, {"a": good.select(F.raise_error(F.lit("broken")).alias("id"))})
    assert rows(read_current(spark, root, "a")) == rows(good)
