"""Feed jobs over a folder of landed tables: scans, normalizers, filters, validation and enrichment.

Each function takes a session and the folder holding the tables
(``<root>/<table>.parquet``) and returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators import enrich as E
from shelfspark.operators import normalize as N
from shelfspark.operators import validate as V
from shelfspark.sources import feeds as S
from shelfspark.sources import listings as L
from shelfspark.session import materialize, work_dir
from shelfspark.tables import commit_tables, read_table

# Run time of the reproducible batch runs.
RUN_TS = "2026-07-01T00:00:00Z"
# Catalog categories the ASIN feed keeps.
WANTED_CATEGORIES = (110, 116)

EBAY_ITEM_COLUMNS = [
    "run_id", "request_no", "fetched_at", "position", "marketplace_code", "source_item_id", "title", "brand",
    "condition", "price_cents", "currency", "image_url", "seller_url",
]
REVERB_ITEM_COLUMNS = [
    "run_id", "page", "position", "marketplace_code", "source_item_id", "title", "brand", "condition",
    "price_cents", "currency", "image_url", "seller_url",
]


# Feed rows are staged (checkpointed) right after parsing.  Later steps filter
# on parsed fields, flag runs and validate; without the stage Spark would push
# those filters below the projection and parse every JSON body again for each
# field a filter names.


def ebay_items(spark: SparkSession, root: str) -> DataFrame:
    return materialize(N.normalize_ebay(S.scan_ebay_pages(read_table(spark, root, "ebay_pages"))))


def reverb_items(spark: SparkSession, root: str, max_pages: int = 3) -> DataFrame:
    return materialize(N.normalize_reverb(S.scan_reverb_pages(read_table(spark, root, "reverb_pages"), max_pages)))


def catalog_rows(spark: SparkSession, root: str) -> DataFrame:
    return S.scan_catalog_csv(read_table(spark, root, "catalog_rows"))


def asin_rows(spark: SparkSession, root: str) -> DataFrame:
    return catalog_rows(spark, root).filter(F.col("file_name").startswith("asin_catalog"))


def named_rows(spark: SparkSession, root: str) -> DataFrame:
    return catalog_rows(spark, root).filter(F.col("file_name").startswith("Named Catalog"))


def asin_listings(spark: SparkSession, root: str) -> DataFrame:
    """ASIN catalog rows in the wanted categories, normalized with category names."""
    rows = N.filter_categories(asin_rows(spark, root), WANTED_CATEGORIES)
    return N.normalize_amazon_asin(rows, read_table(spark, root, "catalog_categories"))


def named_listings(spark: SparkSession, root: str) -> DataFrame:
    return N.normalize_amazon_named(named_rows(spark, root))


def json_items(spark: SparkSession, root: str) -> DataFrame:
    return materialize(S.scan_json_items(read_table(spark, root, "json_imports")))


def scan_ebay_pages(spark: SparkSession, root: str) -> DataFrame:
    """One row per item summary of the latest response of each request."""
    return S.scan_ebay_pages(read_table(spark, root, "ebay_pages"))


def scan_reverb_pages(spark: SparkSession, root: str) -> DataFrame:
    """Listings of each page run up to its stopping page (at most 3 pages)."""
    return S.scan_reverb_pages(read_table(spark, root, "reverb_pages"), 3).select("run_id", "page", "position", "listing")


def scan_catalog_csv(spark: SparkSession, root: str) -> DataFrame:
    """Product rows of the landed catalog files, cells as text."""
    return catalog_rows(spark, root)


def scan_json_items(spark: SparkSession, root: str) -> DataFrame:
    """Typed fields of every import line, with the line kept as raw text."""
    return json_items(spark, root)


def normalize_ebay(spark: SparkSession, root: str) -> DataFrame:
    return ebay_items(spark, root).select(*EBAY_ITEM_COLUMNS)


def normalize_reverb(spark: SparkSession, root: str) -> DataFrame:
    return reverb_items(spark, root).select(*REVERB_ITEM_COLUMNS)


def normalize_amazon_asin(spark: SparkSession, root: str) -> DataFrame:
    """ASIN catalog rows (all categories) as listings with category names and minor-unit prices."""
    return N.normalize_amazon_asin(asin_rows(spark, root), read_table(spark, root, "catalog_categories"))


def normalize_amazon_named(spark: SparkSession, root: str) -> DataFrame:
    return named_listings(spark, root)


def filter_complete_listings(spark: SparkSession, root: str) -> DataFrame:
    """Complete eBay and Reverb rows, tagged by feed and source row."""
    ebay = ebay_items(spark, root).select(
        F.lit("ebay").alias("feed"), F.concat_ws("/", "run_id", "request_no", "position").alias("item_ref"),
        *N.LISTING_FIELDS)
    reverb = reverb_items(spark, root).select(
        F.lit("reverb").alias("feed"), F.concat_ws("/", "run_id", "page", "position").alias("item_ref"),
        *N.LISTING_FIELDS)
    return N.filter_complete_listings(ebay.unionByName(reverb))


def filter_categories(spark: SparkSession, root: str) -> DataFrame:
    return N.filter_categories(asin_rows(spark, root), WANTED_CATEGORIES).select(
        "file_name", "line_no", "asin", "title", "category_id", "img_url", "product_url", "price")


def join_category_names(spark: SparkSession, root: str) -> DataFrame:
    return N.join_category_names(asin_rows(spark, root), read_table(spark, root, "catalog_categories")).select(
        "file_name", "line_no", "category_id", "category_name")


def select_feed_with_fallback(spark: SparkSession, root: str) -> DataFrame:
    return N.select_feed_with_fallback(ebay_items(spark, root)).select(
        "run_id", "request_no", "fetched_at", "position", "mode", "source_item_id", "title", "brand", "condition",
        "price_cents", "currency", "image_url", "seller_url")


def all_feeds(spark: SparkSession, root: str, filtered: bool = True) -> DataFrame:
    """Every normalized feed in one listing-shaped batch, before or after the feeds' own filters."""
    ebay = ebay_items(spark, root)
    reverb = reverb_items(spark, root)
    if filtered:
        ebay = N.select_feed_with_fallback(ebay)
        reverb = N.filter_complete_listings(reverb)
    return N.union_marketplaces(
        ebay=ebay, reverb=reverb, amazon_asin=(asin_listings if filtered else normalize_amazon_asin)(spark, root),
        amazon_named=named_listings(spark, root), json_items=json_items(spark, root))


def union_marketplaces(spark: SparkSession, root: str) -> DataFrame:
    """All feeds in one batch, tagged by feed and source row."""
    return all_feeds(spark, root)


def validate_listings(spark: SparkSession, root: str) -> DataFrame:
    """Import items split into accepted and rejected rows with reasons.

    Rejected rows, with every parsed field and their reasons, are written to a
    quarantine table of their own; accepted rows pass on unchanged.  The result
    names every line's verdict.
    """
    checked = V.validate_listings(json_items(spark, root))
    quarantine = work_dir(spark, "quarantine")
    commit_tables(quarantine, {"quarantine": checked.filter(~F.col("accepted")).drop("accepted")})
    return checked.select("batch_id", "position", "accepted", "reasons")


def feed_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: rows read, complete, accepted and rejected by reason, flagging feeds under 100 rows."""
    batch = all_feeds(spark, root, filtered=False)
    checked = materialize(V.validate_listings(batch).withColumn("_complete", N.is_complete()))
    totals = checked.groupBy("feed").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("_complete").alias("complete"),
        F.count_if(F.col("_complete") & F.col("accepted")).alias("accepted"),
    ).select("feed", F.lit("").alias("reason"), "rows", "complete", "accepted",
             (F.col("accepted") < 100).alias("under_100"))
    reasons = checked.filter("_complete").select("feed", F.explode("reasons").alias("reason")).groupBy(
        "feed", "reason").agg(F.count(F.lit(1)).alias("rows")).select(
        "feed", "reason", "rows", F.lit(None).cast("bigint").alias("complete"),
        F.lit(None).cast("bigint").alias("accepted"), F.lit(None).cast("boolean").alias("under_100"))
    return totals.select("feed", "reason", F.col("rows").cast("bigint"), F.col("complete").cast("bigint"),
                         F.col("accepted").cast("bigint"), "under_100").unionByName(reasons)


def scan_priced_listings(spark: SparkSession, root: str) -> DataFrame:
    return L.scan_priced_listings(read_table(spark, root, "listings"))


def scan_changed_listings(spark: SparkSession, root: str) -> DataFrame:
    """The first 1000 listings changed after 2026-03-01 in (updated_at, id) order."""
    return L.scan_changed_listings(read_table(spark, root, "listings"), "2026-03-01T00:00:00Z", None, 1000)


def standardize_conditions(spark: SparkSession, root: str) -> DataFrame:
    return E.standardize_conditions(read_table(spark, root, "listings")).select("id", "condition", "condition_std")


def tag_title_attributes(spark: SparkSession, root: str) -> DataFrame:
    return E.tag_title_attributes(read_table(spark, root, "listings")).select(
        "id", "brand_tag", "color_tag", "dimensions", "pack_count")


def mine_page_brands(spark: SparkSession, root: str) -> DataFrame:
    return E.mine_page_brands(read_table(spark, root, "product_pages"))


def enriched_asin_listings(spark: SparkSession, root: str) -> DataFrame:
    brands = E.mine_page_brands(read_table(spark, root, "product_pages"))
    return E.enrich_listings(asin_listings(spark, root), brands)


def enrich_listings(spark: SparkSession, root: str) -> DataFrame:
    return enriched_asin_listings(spark, root).select(
        "file_name", "line_no", "source_item_id", "title", "brand", "color", "dimensions", "pack_count")


# Reference SQL (DuckDB, tables registered as views by name) for the queries it can state exactly.
PRICED_LISTINGS_SQL = """
SELECT id, marketplace_code, source_item_id, title, brand, condition, price_cents, currency,
       image_url, seller_url, size, color, category
FROM listings
WHERE price_cents > 0
"""

STANDARD_CONDITIONS_SQL = """
SELECT id, condition,
       CASE WHEN lower(condition) = 'new' THEN 'new'
            WHEN lower(condition) IN ('used', 'pre-owned', 'refurbished') THEN 'good'
            ELSE condition END AS condition_std
FROM listings
"""

CHANGED_LISTINGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY updated_at, id) AS INTEGER) AS rank, id, updated_at,
       marketplace_code, source_item_id, title, brand, condition, price_cents, currency, image_url,
       seller_url, size, color, category, first_seen
FROM (SELECT * FROM listings WHERE updated_at > TIMESTAMPTZ '2026-03-01 00:00:00+00'
      ORDER BY updated_at, id LIMIT 1000)
"""

CATALOG_PRODUCT_ROWS_SQL = """
SELECT file_name, line_no,
       coalesce(asin, '') AS asin, coalesce(title, '') AS title, coalesce(category_id, '') AS category_id,
       coalesce(img_url, '') AS img_url, coalesce(product_url, '') AS product_url, coalesce(price, '') AS price,
       coalesce(name, '') AS name, coalesce(main_category, '') AS main_category,
       coalesce(sub_category, '') AS sub_category, coalesce(image, '') AS image, coalesce(link, '') AS link,
       coalesce(actual_price, '') AS actual_price
FROM catalog_rows
WHERE line_no > 1 AND NOT contains(file_name, 'categories') AND NOT contains(file_name, 'products')
  AND NOT contains(file_name, 'Sports Shoes')
"""

WANTED_CATEGORY_ROWS_SQL = """
SELECT file_name, line_no, coalesce(asin, '') AS asin, coalesce(title, '') AS title,
       coalesce(category_id, '') AS category_id, coalesce(img_url, '') AS img_url,
       coalesce(product_url, '') AS product_url, coalesce(price, '') AS price
FROM catalog_rows
WHERE line_no > 1 AND starts_with(file_name, 'asin_catalog')
  AND regexp_full_match(coalesce(category_id, ''), '[+-]?[0-9]+')
  AND TRY_CAST(category_id AS BIGINT) IN (110, 116)
"""

CATEGORY_NAMES_SQL = """
WITH dim AS (SELECT id, arg_max(category_name, line_no) AS category_name FROM catalog_categories GROUP BY id)
SELECT r.file_name, r.line_no, coalesce(r.category_id, '') AS category_id, d.category_name
FROM catalog_rows r
LEFT JOIN dim d
  ON regexp_full_match(coalesce(r.category_id, ''), '[+-]?[0-9]+') AND TRY_CAST(r.category_id AS BIGINT) = d.id
WHERE r.line_no > 1 AND starts_with(r.file_name, 'asin_catalog')
"""

# Latest response per request, exploded and mapped to listing columns (shared by the two queries below).
_EBAY_ITEMS_SQL = r"""
WITH latest AS (
  SELECT run_id, request_no, arg_max(mode, fetched_at) AS mode, max(fetched_at) AS fetched_at,
         arg_max(body, fetched_at) AS body
  FROM ebay_pages GROUP BY run_id, request_no),
counted AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body, '$.itemSummaries') = 'ARRAY'
                 THEN json_array_length(body, '$.itemSummaries') ELSE 0 END AS n
  FROM latest),
items AS (
  SELECT run_id, mode, request_no, fetched_at, CAST(i AS INTEGER) AS position,
         json_extract(body, '$.itemSummaries[' || i || ']') AS item
  FROM (SELECT *, unnest(range(CAST(n AS BIGINT))) AS i FROM counted)),
fields AS (
  SELECT *,
    CASE WHEN json_type(item, '$.itemId') = 'VARCHAR' THEN nullif(json_extract_string(item, '$.itemId'), '') END AS id1,
    CASE WHEN json_type(item, '$.legacyItemId') = 'VARCHAR' THEN nullif(json_extract_string(item, '$.legacyItemId'), '') END AS id2,
    CASE WHEN json_type(item, '$.item_id') = 'VARCHAR' THEN nullif(json_extract_string(item, '$.item_id'), '') END AS id3,
    CASE WHEN json_type(item, '$.title') = 'VARCHAR' THEN json_extract_string(item, '$.title') END AS t,
    CASE WHEN json_type(item, '$.brand') = 'VARCHAR' THEN 1 ELSE 0 END AS brand_is_text,
    CASE WHEN json_type(item, '$.brand') = 'VARCHAR' THEN json_extract_string(item, '$.brand') END AS b,
    list_filter(CASE WHEN json_type(item, '$.localizedAspects') = 'ARRAY'
                     THEN CAST(json_extract(item, '$.localizedAspects[*]') AS JSON[]) END,
                lambda a: lower(json_extract_string(a, '$.name')) = 'brand' AND json_type(a, '$.values') = 'ARRAY'
                     AND json_array_length(a, '$.values') > 0) AS brand_aspects,
    CASE WHEN json_type(item, '$.condition') = 'VARCHAR' THEN json_extract_string(item, '$.condition') END AS cond,
    CASE WHEN json_type(item, '$.price.value') = 'VARCHAR' THEN json_extract_string(item, '$.price.value') END AS pv,
    CASE WHEN json_type(item, '$.price.currency') = 'VARCHAR' THEN json_extract_string(item, '$.price.currency') END AS cur,
    CASE WHEN json_type(item, '$.image.imageUrl') = 'VARCHAR' THEN nullif(json_extract_string(item, '$.image.imageUrl'), '') END AS img1,
    CASE WHEN json_type(item, '$.thumbnailImages[0].imageUrl') = 'VARCHAR' THEN nullif(json_extract_string(item, '$.thumbnailImages[0].imageUrl'), '') END AS img2,
    CASE WHEN json_type(item, '$.itemWebUrl') = 'VARCHAR' THEN nullif(json_extract_string(item, '$.itemWebUrl'), '') END AS u1,
    CASE WHEN json_type(item, '$.itemUrl') = 'VARCHAR' THEN nullif(json_extract_string(item, '$.itemUrl'), '') END AS u2
  FROM items),
ebay AS (
  SELECT run_id, mode, request_no, fetched_at, position, 'ebay' AS marketplace_code,
         coalesce(id1, id2, id3) AS source_item_id,
         coalesce(nullif(t, ''), '') AS title,
         nullif(CASE WHEN brand_is_text = 1 THEN b ELSE json_extract_string(brand_aspects[1], '$.values[0]') END, '') AS brand,
         cond AS condition,
         CASE WHEN regexp_full_match(pv, '[+-]?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(round_even(CAST(pv AS DOUBLE) * 100, 0) AS BIGINT) END AS price_cents,
         cur AS currency, coalesce(img1, img2) AS image_url, coalesce(u1, u2) AS seller_url
  FROM fields)
"""

EBAY_LISTINGS_SQL = _EBAY_ITEMS_SQL + """
SELECT run_id, request_no, fetched_at, position, marketplace_code, source_item_id, title, brand, condition,
       price_cents, currency, image_url, seller_url FROM ebay
"""

FALLBACK_FEED_SQL = _EBAY_ITEMS_SQL + r""",
complete AS (SELECT * FROM ebay WHERE length(source_item_id) > 0 AND length(title) > 0 AND length(seller_url) > 0),
flags AS (SELECT run_id, bool_or(mode = 'category') AS has_cat FROM complete GROUP BY run_id)
SELECT run_id, request_no, fetched_at, position, mode, source_item_id, title, brand, condition,
       price_cents, currency, image_url, seller_url
FROM complete JOIN flags USING (run_id)
WHERE mode = CASE WHEN has_cat THEN 'category' ELSE 'keyword' END
"""

# Typed fields of every import line.
IMPORT_ITEMS_SQL = r"""
WITH p AS (SELECT *, CASE WHEN json_valid(item) AND json_type(item) = 'OBJECT' THEN item::JSON END AS j FROM json_imports)
SELECT batch_id, position, received_at,
  CASE WHEN json_type(j, '$.marketplace_code') = 'VARCHAR' THEN json_extract_string(j, '$.marketplace_code') END AS marketplace_code,
  CASE WHEN json_type(j, '$.source_item_id') = 'VARCHAR' THEN json_extract_string(j, '$.source_item_id') END AS source_item_id,
  CASE WHEN json_type(j, '$.title') = 'VARCHAR' THEN json_extract_string(j, '$.title') END AS title,
  CASE WHEN json_type(j, '$.brand') = 'VARCHAR' THEN json_extract_string(j, '$.brand') END AS brand,
  CASE WHEN json_type(j, '$.condition') = 'VARCHAR' THEN json_extract_string(j, '$.condition') END AS condition,
  CASE WHEN json_type(j, '$.price_cents') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.price_cents') AS BIGINT)
       WHEN json_type(j, '$.price_cents') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.price_cents'), '-?[0-9]+')
       THEN TRY_CAST(json_extract_string(j, '$.price_cents') AS BIGINT) END AS price_cents,
  CASE WHEN json_type(j, '$.currency') = 'VARCHAR' THEN json_extract_string(j, '$.currency') END AS currency,
  CASE WHEN json_type(j, '$.image_url') = 'VARCHAR' THEN json_extract_string(j, '$.image_url') END AS image_url,
  CASE WHEN json_type(j, '$.seller_url') = 'VARCHAR' THEN json_extract_string(j, '$.seller_url') END AS seller_url,
  CASE WHEN json_type(j, '$.size') = 'VARCHAR' THEN json_extract_string(j, '$.size') END AS size,
  CASE WHEN json_type(j, '$.color') = 'VARCHAR' THEN json_extract_string(j, '$.color') END AS color,
  CASE WHEN json_type(j, '$.category') = 'VARCHAR' THEN json_extract_string(j, '$.category') END AS category,
  item AS raw
FROM p
"""

# Catalog product rows and the category dimension (shared by the two queries below).
_CATALOG_SQL = r"""
WITH rows AS (
  SELECT file_name, line_no,
       coalesce(asin, '') AS asin, coalesce(title, '') AS title, coalesce(category_id, '') AS category_id,
       coalesce(img_url, '') AS img_url, coalesce(product_url, '') AS product_url, coalesce(price, '') AS price,
       coalesce(name, '') AS name, coalesce(main_category, '') AS main_category,
       coalesce(sub_category, '') AS sub_category, coalesce(image, '') AS image, coalesce(link, '') AS link,
       coalesce(actual_price, '') AS actual_price
  FROM catalog_rows
  WHERE line_no > 1 AND NOT contains(file_name, 'categories') AND NOT contains(file_name, 'products')
    AND NOT contains(file_name, 'Sports Shoes')),
dim AS (SELECT id, arg_max(category_name, line_no) AS category_name FROM catalog_categories GROUP BY id)
"""

ASIN_LISTINGS_SQL = _CATALOG_SQL + r"""
SELECT r.file_name, r.line_no, 'amazon' AS marketplace_code, r.asin AS source_item_id, r.title,
       CAST(NULL AS VARCHAR) AS brand, d.category_name AS category,
       CASE WHEN regexp_full_match(r.price, '[+-]?[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(round_even(CAST(r.price AS DOUBLE) * 100, 0) AS BIGINT) END AS price_cents,
       'USD' AS currency, r.img_url AS image_url, r.product_url AS seller_url
FROM rows r LEFT JOIN dim d
  ON regexp_full_match(r.category_id, '[+-]?[0-9]+') AND TRY_CAST(r.category_id AS BIGINT) = d.id
WHERE starts_with(r.file_name, 'asin_catalog')
"""

NAMED_LISTINGS_SQL = _CATALOG_SQL + r""",
split AS (
  SELECT *, regexp_extract(actual_price, '^([^0-9]*)', 1) AS sym FROM rows WHERE starts_with(file_name, 'Named Catalog')),
amt AS (
  SELECT *, replace(regexp_extract(substr(actual_price, length(sym) + 1), '^([0-9][0-9,]*(\.[0-9]+)?)', 1), ',', '') AS a FROM split)
SELECT file_name, line_no, 'amazon' AS marketplace_code, name AS source_item_id, name AS title,
       main_category AS category, sub_category,
       CASE WHEN length(a) > 0 THEN TRY_CAST(round_even(CAST(a AS DOUBLE) * 100, 0) AS BIGINT) END AS price_cents,
       CASE sym WHEN '₹' THEN 'INR' WHEN '$' THEN 'USD' WHEN '£' THEN 'GBP' WHEN '€' THEN 'EUR' END AS currency,
       image AS image_url, link AS seller_url
FROM amt
"""

# Import lines with the reasons each breaks a stored-table rule (shared with the listings merge).
_CHECKED_IMPORTS_SQL = r"""
WITH p AS (SELECT *, CASE WHEN json_valid(item) AND json_type(item) = 'OBJECT' THEN item::JSON END AS j FROM json_imports),
items AS (
SELECT batch_id, position, received_at,
  CASE WHEN json_type(j, '$.marketplace_code') = 'VARCHAR' THEN json_extract_string(j, '$.marketplace_code') END AS marketplace_code,
  CASE WHEN json_type(j, '$.source_item_id') = 'VARCHAR' THEN json_extract_string(j, '$.source_item_id') END AS source_item_id,
  CASE WHEN json_type(j, '$.title') = 'VARCHAR' THEN json_extract_string(j, '$.title') END AS title,
  CASE WHEN json_type(j, '$.brand') = 'VARCHAR' THEN json_extract_string(j, '$.brand') END AS brand,
  CASE WHEN json_type(j, '$.condition') = 'VARCHAR' THEN json_extract_string(j, '$.condition') END AS condition,
  CASE WHEN json_type(j, '$.price_cents') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.price_cents') AS BIGINT)
       WHEN json_type(j, '$.price_cents') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.price_cents'), '-?[0-9]+')
       THEN TRY_CAST(json_extract_string(j, '$.price_cents') AS BIGINT) END AS price_cents,
  CASE WHEN json_type(j, '$.currency') = 'VARCHAR' THEN json_extract_string(j, '$.currency') END AS currency,
  CASE WHEN json_type(j, '$.image_url') = 'VARCHAR' THEN json_extract_string(j, '$.image_url') END AS image_url,
  CASE WHEN json_type(j, '$.seller_url') = 'VARCHAR' THEN json_extract_string(j, '$.seller_url') END AS seller_url,
  CASE WHEN json_type(j, '$.size') = 'VARCHAR' THEN json_extract_string(j, '$.size') END AS size,
  CASE WHEN json_type(j, '$.color') = 'VARCHAR' THEN json_extract_string(j, '$.color') END AS color,
  CASE WHEN json_type(j, '$.category') = 'VARCHAR' THEN json_extract_string(j, '$.category') END AS category,
  item AS raw
FROM p),
checked AS (
SELECT *, list_filter([
    CASE WHEN marketplace_code IS NULL THEN 'missing_marketplace_code' END,
    CASE WHEN source_item_id IS NULL THEN 'missing_source_item_id' END,
    CASE WHEN title IS NULL THEN 'missing_title' END,
    CASE WHEN seller_url IS NULL THEN 'missing_seller_url' END,
    CASE WHEN price_cents < 0 THEN 'negative_price' END,
    CASE WHEN price_cents > 2147483647 THEN 'price_out_of_range' END,
    CASE WHEN currency IS NOT NULL AND length(currency) <> 3 THEN 'bad_currency' END], lambda r: r IS NOT NULL) AS reasons
FROM items)
"""

IMPORT_VERDICTS_SQL = _CHECKED_IMPORTS_SQL + r"""
SELECT batch_id, position, len(reasons) = 0 AS accepted, reasons FROM checked
"""

# Reverb page runs up to their stopping page, exploded and mapped to listing columns (a CTE list
# without WITH, shared by the queries below).
_REVERB_ITEMS_SQL = r"""
rp AS (
  SELECT run_id, page, fetched_at, body FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, page ORDER BY fetched_at DESC, body) AS rn FROM reverb_pages)
  WHERE rn = 1 AND page BETWEEN 1 AND 3),
rparsed AS (
  SELECT run_id, page, fetched_at, body,
    CASE WHEN json_valid(body) AND json_type(body, '$.listings') = 'ARRAY' THEN json_array_length(body, '$.listings') ELSE 0 END AS n,
    CASE WHEN json_valid(body) THEN TRY_CAST(json_extract_string(body, '$.total_pages') AS BIGINT) END AS tp
  FROM rp),
rok AS (SELECT *, n > 0 AND tp IS NOT NULL AND tp > page AS goes_on FROM rparsed),
rread AS (
  SELECT o.* FROM rok o
  WHERE o.n > 0 AND NOT EXISTS (
    SELECT 1 FROM range(1, o.page) r(q)
    WHERE NOT EXISTS (SELECT 1 FROM rok x WHERE x.run_id = o.run_id AND x.page = r.q AND x.goes_on))),
rlist AS (
  SELECT run_id, page, fetched_at, CAST(i AS INTEGER) AS position, json_extract(body, '$.listings[' || i || ']') AS l
  FROM (SELECT *, unnest(range(CAST(n AS BIGINT))) AS i FROM rread)),
reverb AS (
  SELECT run_id, page, fetched_at, position, 'reverb' AS marketplace_code,
    CASE WHEN json_type(l, '$.id') = 'VARCHAR' THEN json_extract_string(l, '$.id')
         WHEN json_type(l, '$.id') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(l, '$.id') END AS source_item_id,
    coalesce(nullif(CASE WHEN json_type(l, '$.title') = 'VARCHAR' THEN json_extract_string(l, '$.title') END, ''), '') AS title,
    CASE WHEN json_type(l, '$.make') = 'VARCHAR' THEN json_extract_string(l, '$.make') END AS brand,
    CASE WHEN json_type(l, '$.condition.display_name') = 'VARCHAR' THEN json_extract_string(l, '$.condition.display_name') END AS condition,
    CASE WHEN json_type(l, '$.price.amount') = 'VARCHAR' AND regexp_full_match(json_extract_string(l, '$.price.amount'), '[+-]?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(round_even(CAST(json_extract_string(l, '$.price.amount') AS DOUBLE) * 100, 0) AS BIGINT) END AS price_cents,
    CASE WHEN json_type(l, '$.price.currency') = 'VARCHAR' THEN json_extract_string(l, '$.price.currency') END AS currency,
    coalesce(
      nullif(CASE WHEN json_type(l, '$.photos[0]._links.full.href') = 'VARCHAR' THEN json_extract_string(l, '$.photos[0]._links.full.href') END, ''),
      nullif(CASE WHEN json_type(l, '$.photos[0]._links.large_crop.href') = 'VARCHAR' THEN json_extract_string(l, '$.photos[0]._links.large_crop.href') END, ''),
      nullif(CASE WHEN json_type(l, '$._links.photo.href') = 'VARCHAR' THEN json_extract_string(l, '$._links.photo.href') END, '')) AS image_url,
    CASE WHEN json_type(l, '$._links.web.href') = 'VARCHAR' THEN json_extract_string(l, '$._links.web.href') END AS seller_url
  FROM rlist)
"""

REVERB_LISTINGS_SQL = "WITH " + _REVERB_ITEMS_SQL + r"""
SELECT run_id, page, position, marketplace_code, source_item_id, title, brand, condition, price_cents, currency,
       image_url, seller_url FROM reverb
"""

_COMPLETE = "length(source_item_id) > 0 AND length(title) > 0 AND length(seller_url) > 0"
_LISTING_FIELDS = "marketplace_code, source_item_id, title, brand, condition, price_cents, currency, image_url, seller_url"

COMPLETE_FEED_ROWS_SQL = _EBAY_ITEMS_SQL + ", " + _REVERB_ITEMS_SQL + f"""
SELECT 'ebay' AS feed, run_id || '/' || request_no || '/' || position AS item_ref, {_LISTING_FIELDS} FROM ebay WHERE {_COMPLETE}
UNION ALL
SELECT 'reverb', run_id || '/' || page || '/' || position, {_LISTING_FIELDS} FROM reverb WHERE {_COMPLETE}
"""

# Every feed normalized and tagged, as union_marketplaces builds its batch (shared by the queries below).
_ALL_FEEDS_SQL = (
    _EBAY_ITEMS_SQL + ", " + _REVERB_ITEMS_SQL + ", "
    + _CHECKED_IMPORTS_SQL.replace("WITH p AS", "p AS", 1).replace("items AS (", "json_rows AS (", 1).replace("FROM items)", "FROM json_rows)")
    + ", " + _CATALOG_SQL.replace("WITH rows AS", "rows AS", 1)
    + r""",
ebay_complete AS (SELECT * FROM ebay WHERE length(source_item_id) > 0 AND length(title) > 0 AND length(seller_url) > 0),
flags AS (SELECT run_id, bool_or(mode = 'category') AS has_cat FROM ebay_complete GROUP BY run_id),
every_asin AS (
  SELECT r.file_name, r.line_no, r.category_id, 'amazon' AS marketplace_code, r.asin AS source_item_id, r.title,
       CAST(NULL AS VARCHAR) AS brand, d.category_name AS category,
       CASE WHEN regexp_full_match(r.price, '[+-]?[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(round_even(CAST(r.price AS DOUBLE) * 100, 0) AS BIGINT) END AS price_cents,
       'USD' AS currency, r.img_url AS image_url, r.product_url AS seller_url
  FROM rows r LEFT JOIN dim d
    ON regexp_full_match(r.category_id, '[+-]?[0-9]+') AND TRY_CAST(r.category_id AS BIGINT) = d.id
  WHERE starts_with(r.file_name, 'asin_catalog')),
asin AS (SELECT * FROM every_asin WHERE regexp_full_match(category_id, '[+-]?[0-9]+') AND TRY_CAST(category_id AS BIGINT) IN (110, 116)),
named AS (
  SELECT *, replace(regexp_extract(substr(actual_price, length(sym) + 1), '^([0-9][0-9,]*(\.[0-9]+)?)', 1), ',', '') AS a
  FROM (SELECT *, regexp_extract(actual_price, '^([^0-9]*)', 1) AS sym FROM rows WHERE starts_with(file_name, 'Named Catalog'))),
unioned AS (
  SELECT 'ebay' AS feed, run_id || '/' || request_no || '/' || position AS item_ref, fetched_at AS seq_ts,
    marketplace_code, source_item_id, title, brand, condition, price_cents, currency, image_url, seller_url,
    NULL::VARCHAR AS size, NULL::VARCHAR AS color, NULL::VARCHAR AS category, NULL::VARCHAR AS raw
  FROM ebay_complete JOIN flags USING (run_id) WHERE mode = CASE WHEN has_cat THEN 'category' ELSE 'keyword' END
  UNION ALL
  SELECT 'reverb', run_id || '/' || page || '/' || position, fetched_at, marketplace_code, source_item_id, title, brand,
    condition, price_cents, currency, image_url, seller_url, NULL, NULL, NULL, NULL
  FROM reverb WHERE length(source_item_id) > 0 AND length(title) > 0 AND length(seller_url) > 0
  UNION ALL
  SELECT 'amazon_asin', file_name || '/' || line_no, NULL, marketplace_code, source_item_id, title, brand, NULL,
    price_cents, currency, image_url, seller_url, NULL, NULL, category, NULL FROM asin
  UNION ALL
  SELECT 'amazon_named', file_name || '/' || line_no, NULL, 'amazon', name, name, NULL, NULL,
    CASE WHEN length(a) > 0 THEN TRY_CAST(round_even(CAST(a AS DOUBLE) * 100, 0) AS BIGINT) END,
    CASE sym WHEN '₹' THEN 'INR' WHEN '$' THEN 'USD' WHEN '£' THEN 'GBP' WHEN '€' THEN 'EUR' END,
    image, link, NULL, NULL, main_category, NULL FROM named
  UNION ALL
  SELECT 'json', batch_id || '/' || position, received_at, marketplace_code, source_item_id, title, brand, condition,
    price_cents, currency, image_url, seller_url, size, color, category, raw FROM json_rows)
"""
)

UNIONED_FEEDS_SQL = _ALL_FEEDS_SQL + "SELECT * FROM unioned"

FEED_QUALITY_SQL = _ALL_FEEDS_SQL + r""",
everything AS (
  SELECT 'ebay' AS feed, marketplace_code, source_item_id, title, seller_url, price_cents, currency FROM ebay
  UNION ALL SELECT 'reverb', marketplace_code, source_item_id, title, seller_url, price_cents, currency FROM reverb
  UNION ALL SELECT feed, marketplace_code, source_item_id, title, seller_url, price_cents, currency FROM unioned
    WHERE feed NOT IN ('ebay', 'reverb', 'amazon_asin')
  UNION ALL SELECT 'amazon_asin', marketplace_code, source_item_id, title, seller_url, price_cents, currency FROM every_asin),
checked_all AS (
  SELECT feed, coalesce(length(source_item_id) > 0, false) AND coalesce(length(title) > 0, false) AND coalesce(length(seller_url) > 0, false) AS complete,
    list_filter([
      CASE WHEN marketplace_code IS NULL THEN 'missing_marketplace_code' END,
      CASE WHEN source_item_id IS NULL THEN 'missing_source_item_id' END,
      CASE WHEN title IS NULL THEN 'missing_title' END,
      CASE WHEN seller_url IS NULL THEN 'missing_seller_url' END,
      CASE WHEN price_cents < 0 THEN 'negative_price' END,
      CASE WHEN price_cents > 2147483647 THEN 'price_out_of_range' END,
      CASE WHEN currency IS NOT NULL AND length(currency) <> 3 THEN 'bad_currency' END], lambda r: r IS NOT NULL) AS reasons
  FROM everything)
SELECT feed, '' AS reason, count(*) AS rows, count(*) FILTER (WHERE complete) AS complete,
  count(*) FILTER (WHERE complete AND len(reasons) = 0) AS accepted,
  count(*) FILTER (WHERE complete AND len(reasons) = 0) < 100 AS under_100
FROM checked_all GROUP BY feed
UNION ALL
SELECT feed, reason, count(*), NULL, NULL, NULL
FROM (SELECT feed, unnest(reasons) AS reason FROM checked_all WHERE complete) GROUP BY feed, reason
"""
