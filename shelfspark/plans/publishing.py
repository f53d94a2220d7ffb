"""Document jobs: listing, product-offer and cluster documents, index rebuilds and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators import documents as D
from shelfspark.operators.embed import hashed_trigram_encoder
from shelfspark.plans.feeds import RUN_TS
from shelfspark.plans.resolution import kept_offers
from shelfspark.session import materialize, work_dir
from shelfspark.sources.listings import changed_after
from shelfspark.tables import commit_tables, read_current, read_table, write_state_file


def listing_documents(spark: SparkSession, root: str) -> DataFrame:
    return D.listing_documents(read_table(spark, root, "listings"), RUN_TS)


def product_documents(spark: SparkSession, root: str) -> DataFrame:
    return D.product_offer_documents(
        read_table(spark, root, "products"), read_table(spark, root, "product_links"), read_table(spark, root, "listings"))


def product_offer_documents(spark: SparkSession, root: str) -> DataFrame:
    return product_documents(spark, root)


def product_offer_spread(spark: SparkSession, root: str) -> DataFrame:
    """How widely each product's live offers are priced, and which shops offer it."""
    return D.offer_price_spread(
        read_table(spark, root, "products"), read_table(spark, root, "product_links"), read_table(spark, root, "listings"))


def cluster_docs(spark: SparkSession, root: str) -> DataFrame:
    kept = kept_offers(spark, root).select("id", "hash_key", "leader_id")
    return materialize(D.cluster_documents(kept, read_table(spark, root, "listings"), hashed_trigram_encoder()))


def cluster_documents(spark: SparkSession, root: str) -> DataFrame:
    return cluster_docs(spark, root)


def load_report(spark: SparkSession, root: str) -> DataFrame:
    """Dry-run report of a full listing index: per marketplace, source, planned, published, failed."""
    listings = read_table(spark, root, "listings")
    return D.load_report(listings, D.listing_documents(listings, RUN_TS), None)


def term_postings(spark: SparkSession, root: str) -> DataFrame:
    return D.term_postings(product_documents(spark, root))


def replace_target(spark: SparkSession, name: str, docs: DataFrame) -> DataFrame:
    """Write ``docs`` as the whole new version of a document target and read it back."""
    target_root = work_dir(spark, name)
    commit_tables(target_root, {"documents": docs})
    return read_current(spark, target_root, "documents")


def offer_index_full(spark: SparkSession, root: str) -> DataFrame:
    """Build every product document once and reload the product target with them."""
    docs = product_documents(spark, root)
    return replace_target(spark, "offer-index", docs)


def cluster_index_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Drop and rebuild the cluster document target from priced listings with vectors."""
    return replace_target(spark, "cluster-index", cluster_docs(spark, root))


def index_listings(spark: SparkSession, listings: DataFrame, target_root: str, since: str | None = None,
                   after_id: int | None = None, limit: int | None = None, dry_run: bool = False,
                   run_ts: str = RUN_TS) -> dict:
    """Upsert listing documents changed after a cursor into a target; report planned/published/failed.

    The cursor order is (updated_at, id); the run covers every qualifying row
    (or the first ``limit``) in one distributed write instead of page by page,
    and the cursor position after the run is stored beside the target.
    """
    rows = listings.filter(changed_after(since, after_id))
    if limit is not None:
        rows = rows.orderBy("updated_at", "id").limit(limit)
    planned = rows.count()
    report = {"planned": planned, "published": 0, "failed": 0, "target": None}
    if dry_run or planned == 0:
        return report
    docs = D.listing_documents(rows, run_ts)
    try:
        current = read_current(spark, target_root, "documents")
    except FileNotFoundError:
        current = None
    nxt = docs if current is None else current.join(docs.select("doc_id"), "doc_id", "left_anti").unionByName(docs)
    version = commit_tables(target_root, {"documents": nxt})
    published = spark.read.parquet(f"{version}/documents").join(docs.select("doc_id"), "doc_id", "left_semi").count()
    last = rows.orderBy(F.col("updated_at").desc(), F.col("id").desc()).select("updated_at", "id").first()
    write_state_file(spark, f"{target_root}/_CURSOR", f"{last['updated_at'].isoformat()} {last['id']}")
    report.update(published=published, failed=planned - published, target=version)
    return report


def listing_index_full(spark: SparkSession, root: str) -> DataFrame:
    """Whole indexer run with no cursor and no limit: every listing's document exactly once."""
    target_root = work_dir(spark, "listing-index")
    report = index_listings(spark, read_table(spark, root, "listings"), target_root)
    if report["target"] is None:
        return D.listing_documents(read_table(spark, root, "listings"), RUN_TS).limit(0)
    return spark.read.parquet(f"{report['target']}/documents")


# Reference SQL (DuckDB, tables registered as views by name) for the queries it can state exactly.
LISTING_DOCUMENTS_SQL = """
SELECT 'src-' || CAST(id AS VARCHAR) AS doc_id, id AS source_id, coalesce(marketplace_code, 'ebay') AS marketplace,
       title, brand, condition, price_cents, currency, image_url AS image,
       CASE WHEN seller_url IS NOT NULL AND length(seller_url) > 0 THEN [seller_url] ELSE []::VARCHAR[] END
         AS seller_urls,
       strftime(make_timestamp(epoch_us(coalesce(updated_at, TIMESTAMPTZ '2026-07-01 00:00:00+00'))),
                '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN epoch_us(coalesce(updated_at, TIMESTAMPTZ '2026-07-01 00:00:00+00')) % 1000000 <> 0
                 THEN '.' || lpad(CAST(epoch_us(updated_at) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
         || '+00:00' AS updated_at
FROM listings
"""

LOAD_REPORT_SQL = """
SELECT marketplace_code, count(*) AS source_count, count(*) AS planned, count(*) AS published,
       CAST(0 AS BIGINT) AS failed, count(*) < 100 AS under_100
FROM listings
GROUP BY marketplace_code
"""

PRODUCT_OFFER_DOCUMENTS_SQL = """
WITH offers AS (
  SELECT k.canonical_id, l.id, l.marketplace_code, l.price_cents, l.seller_url, l.condition
  FROM product_links k JOIN listings l ON l.id = k.source_id
  WHERE k.active AND k.canonical_id IS NOT NULL
), per AS (
  SELECT canonical_id, count(*) AS offer_count,
         list({'marketplace': marketplace_code, 'price_cents': price_cents, 'seller_url': seller_url,
               'condition': condition} ORDER BY id) AS offers
  FROM offers GROUP BY canonical_id
)
SELECT 'can-' || CAST(p.id AS VARCHAR) AS doc_id, p.id, p.brand, p.title, p.category, p.image_url,
       p.min_price_cents AS price_cents, p.currency,
       strftime(make_timestamp(epoch_us(p.last_seen)), '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN epoch_us(p.last_seen) % 1000000 <> 0
                 THEN '.' || lpad(CAST(epoch_us(p.last_seen) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
         || '+00:00' AS last_seen,
       per.offer_count, per.offers
FROM per JOIN products p ON p.id = per.canonical_id
"""

# Price spread of each product's live offers (active links to existing products and listings).
OFFER_SPREAD_SQL = """
WITH offers AS (
  SELECT k.canonical_id, l.marketplace_code, l.price_cents AS price
  FROM product_links k JOIN listings l ON l.id = k.source_id
  WHERE k.active AND k.canonical_id IS NOT NULL AND k.canonical_id IN (SELECT id FROM products))
SELECT canonical_id AS product_id, count(*) AS offer_count, count(price) AS priced_offers,
       min(price) AS min_price_cents, max(price) AS max_price_cents,
       CAST(max(price) AS BIGINT) - CAST(min(price) AS BIGINT) AS price_spread_cents,
       list_sort(list_distinct(list(marketplace_code))) AS marketplaces
FROM offers GROUP BY canonical_id
"""
