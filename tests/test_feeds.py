"""Feed scans, normalizers, validation and enrichment on small rows built here (odd values included)."""

import json

from pyspark.sql import functions as F
from shelfspark.operators import normalize as N
from shelfspark.operators import validate as V
from shelfspark.sources import feeds as S


def ebay_items(spark, items):
    rows = [("r1", "keyword", 0, 200, "2026-01-01 00:00:00", json.dumps({"itemSummaries": items}))]
    pages = spark.createDataFrame(rows, "run_id string, mode string, request_no int, http_status int, f string, body string")
    pages = pages.withColumn("fetched_at", F.to_timestamp("f")).drop("f")
    return N.normalize_ebay(S.scan_ebay_pages(pages)).orderBy("position").collect()


def test_ebay_prices_and_brands(spark):
    base = {"itemId": "x", "title": "T", "itemWebUrl": "u"}
    items = [
        dict(base, price={"value": "19.99", "currency": "USD"}),
        dict(base, price={"value": "0.125"}),
        dict(base, price={"value": "1.005"}),
        dict(base, price={"value": "abc"}),
        dict(base, price={"value": "1,299.00"}),
        dict(base, price={"value": "-1"}),
        dict(base, brand="", localizedAspects=[{"name": "Brand", "values": ["Acme"]}]),
        dict(base, brand=7, localizedAspects=[{"name": "BRAND", "values": []}, {"name": "brand", "values": ["Acme"]}]),
        {"legacyItemId": "", "item_id": "z", "title": None, "itemUrl": "v", "thumbnailImages": [{"imageUrl": "t.jpg"}]},
    ]
    out = ebay_items(spark, items)
    assert [r.price_cents for r in out[:6]] == [1999, 12, 100, None, None, -100]
    assert out[6].brand is None
    assert out[7].brand == "Acme"
    assert (out[8].source_item_id, out[8].title, out[8].seller_url, out[8].image_url) == ("z", "", "v", "t.jpg")


def test_ebay_body_without_array_gives_no_rows(spark):
    rows = [("r1", "keyword", 0, 500, '{"error": "x"}'), ("r1", "keyword", 1, 200, '{"itemSummaries": {"a": 1}}'),
            ("r1", "keyword", 2, 200, "not json")]
    pages = spark.createDataFrame(rows, "run_id string, mode string, request_no int, http_status int, body string")
    pages = pages.withColumn("fetched_at", F.current_timestamp())
    assert S.scan_ebay_pages(pages).count() == 0


def test_array_elements_keep_their_json_form(spark):
    elements = ["abc", "7", 7, None, True, [1, "x"], {"a": None}, "{}", 2.5]
    one = spark.createDataFrame([("r", 1, json.dumps({"itemSummaries": elements, "listings": elements}))], "run_id string, n int, body string")
    pages = one.select("run_id", F.lit("keyword").alias("mode"), F.col("n").alias("request_no"), F.col("n").alias("page"),
                       F.lit(200).alias("http_status"), F.current_timestamp().alias("fetched_at"), "body")
    for scanned, column in ((S.scan_ebay_pages(pages), "item"), (S.scan_reverb_pages(pages), "listing")):
        assert [json.loads(r[column]) for r in scanned.orderBy("position").collect()] == elements


def reverb_pages(spark, pages):
    rows = [("run", p, f"2026-01-0{p} 00:00:00", json.dumps(b)) for p, b in pages]
    df = spark.createDataFrame(rows, "run_id string, page int, f string, body string")
    return df.withColumn("fetched_at", F.to_timestamp("f")).drop("f")


def test_reverb_stops_at_empty_page(spark):
    item = {"id": 1, "title": "t", "_links": {"web": {"href": "u"}}}
    df = reverb_pages(spark, [(1, {"listings": [item], "total_pages": 3}), (2, {"listings": [], "total_pages": 3}),
                              (3, {"listings": [item], "total_pages": 3})])
    assert [r.page for r in S.scan_reverb_pages(df, 3).collect()] == [1]


def test_reverb_stops_at_total_pages_and_missing_total(spark):
    item = {"id": "a1", "title": "t", "_links": {"web": {"href": "u"}}}
    df = reverb_pages(spark, [(1, {"listings": [item, item], "total_pages": 2}), (2, {"listings": [item]}),
                              (3, {"listings": [item], "total_pages": 9})])
    pages = sorted(r.page for r in S.scan_reverb_pages(df, 3).collect())
    assert pages == [1, 1, 2]


def test_reverb_missing_id_is_null(spark):
    item = {"title": "t", "_links": {"web": {"href": "u"}}, "photos": [{"_links": {"large_crop": {"href": "p"}}}]}
    df = reverb_pages(spark, [(1, {"listings": [item, dict(item, id=42)], "total_pages": 1})])
    out = N.normalize_reverb(S.scan_reverb_pages(df, 3)).orderBy("position").collect()
    assert out[0].source_item_id is None and out[1].source_item_id == "42"
    assert out[0].image_url == "p"
    assert N.filter_complete_listings(N.normalize_reverb(S.scan_reverb_pages(df, 3))).count() == 1


def test_named_prices(spark):
    rows = spark.createDataFrame([("f", 2, "₹1,299"), ("f", 3, "$179"), ("f", 4, "€18.40"), ("f", 5, "1299"),
                                  ("f", 6, "¥5")], "file_name string, line_no int, actual_price string")
    for c in ["name", "main_category", "sub_category", "image", "link"]:
        rows = rows.withColumn(c, F.lit(""))
    got = [(r.price_cents, r.currency) for r in N.normalize_amazon_named(rows).orderBy("line_no").collect()]
    assert got == [(129900, "INR"), (17900, "USD"), (1840, "EUR"), (129900, None), (500, None)]
    legacy = N.normalize_amazon_named(rows, legacy_prices=True).orderBy("line_no").first()
    assert (legacy.price_cents, legacy.currency) == (1, "₹")


def test_validation_reasons(spark):
    rows = spark.createDataFrame(
        [("ebay", "1", "t", "u", -1, "USD"), ("ebay", "2", "t", None, 10, "$"), (None, None, None, None, 3000000000, " usd"),
         ("ebay", "3", "t", "", None, None), ("ebay", "4", "t", "u", 0, "usd")],
        "marketplace_code string, source_item_id string, title string, seller_url string, price_cents bigint, currency string")
    got = {r.source_item_id: r.reasons for r in V.validate_listings(rows).collect()}
    assert got["1"] == ["negative_price"]
    assert got["2"] == ["missing_seller_url", "bad_currency"]
    assert got[None] == ["missing_marketplace_code", "missing_source_item_id", "missing_title", "missing_seller_url",
                         "price_out_of_range", "bad_currency"]
    assert got["3"] == [] and got["4"] == []


def test_fallback_prefers_category_rows(spark):
    rows = spark.createDataFrame(
        [("r1", "category", "a", "t", "u"), ("r1", "keyword", "b", "t", "u"), ("r2", "category", "", "t", "u"),
         ("r2", "keyword", "c", "t", "u")], "run_id string, mode string, source_item_id string, title string, seller_url string")
    got = sorted(r.source_item_id for r in N.select_feed_with_fallback(rows).collect())
    assert got == ["a", "c"]


def test_values_that_are_no_text_count_as_missing(spark):
    from shelfspark.operators.normalize import normalize_ebay

    # Made-up items: a brand aspect must be text.
    items = ['{"localizedAspects": [{"name": "Brand", "values": [7]}]}', '{"localizedAspects": [{"name": "BRAND", "values": ["Acme"]}]}']
    rows = spark.createDataFrame([(i,) for i in items], "item string").selectExpr(
        "'r' run_id", "'category' mode", "0 request_no", "current_timestamp() fetched_at", "0 position", "item")
    assert sorted((r.brand or "") for r in normalize_ebay(rows).collect()) == ["", "Acme"]


def test_catalog_files_keep_their_cells(spark, tmp_path):
    # Made-up files: other column order, quotes, breaks inside a cell, and text that is no UTF-8.
    (tmp_path / "asin one.csv").write_text('price,asin,title\n 7 ,007,"a ""b"",\nc"\nNA,,é\n', encoding="utf-8")
    (tmp_path / "two.csv").write_text("title,asin,other\ncafé,x,1\n", encoding="latin-1")
    (tmp_path / "old_products.csv").write_text("title\nno\n", encoding="utf-8")
    got = S.read_catalog_files(spark, str(tmp_path)).select("file_name", "record_no", "asin", "title", "price", "name").collect()
    assert sorted(map(tuple, got)) == [
        ("asin one.csv", 1, "007", 'a "b",\nc', " 7 ", ""), ("asin one.csv", 2, "", "é", "NA", ""), ("two.csv", 1, "x", "café", "", "")]


def test_reverb_ids_of_any_length(spark):
    # Made-up listings.
    ids = ["12345678901234567890123", "7", '"a7"', "null", "1.5"]
    rows = spark.createDataFrame([(i, f'{{"id": {x}}}') for i, x in enumerate(ids)], "position int, listing string").selectExpr(
        "'r' run_id", "1 page", "position", "listing")
    got = {r.position: r.source_item_id for r in N.normalize_reverb(rows).collect()}
    assert [got[i] for i in range(5)] == ["12345678901234567890123", "7", "a7", None, None]
