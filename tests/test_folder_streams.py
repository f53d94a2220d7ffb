"""Streams over tables stored as folders of several files, as large tables are."""

import os

import pytest

from shelfspark.plans import loads
from shelfspark.tables import read_state_file, write_state_file

COLUMNS = ["marketplace_code", "source_item_id", "title", "price_cents", "seller_url"]


@pytest.fixture(scope="module")
def folder_root(spark, sf0001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    for name in ("listings", "products", "product_links", "ebay_pages"):
        spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


def rows(df, columns=COLUMNS):
    return sorted(map(repr, df.select(columns).collect()))


def test_state_files_are_replaced(spark, tmp_path):
    path = str(tmp_path / "marker")
    for text in ("one", "two"):
        write_state_file(spark, path, text)
        assert read_state_file(spark, path) == text
