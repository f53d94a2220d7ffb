"""Load jobs that change the stored tables: feed loads, merges, imports and catalog rebuilds.

A job reads the current tables, computes those that change, and commits them
together as one version (see :func:`shelfspark.tables.commit_tables`), with
rejected rows in a ``quarantine`` table and the loaded runs in ``runs`` (import
lines in ``applied``), so a restarted job skips them.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.text import attribute_key
from shelfspark.operators import merge as G
from shelfspark.operators import normalize as N
from shelfspark.operators import resolve as R
from shelfspark.operators import validate as V
from shelfspark.operators.util import dense_number
from shelfspark.plans import feeds as P
from shelfspark.plans.resolution import embedding_members
from shelfspark.session import materialize, work_dir
from shelfspark.sources import feeds as S
from shelfspark.sources.listings import scan_priced_listings
from shelfspark.tables import (
    FEED_COLUMNS,
    LINK_COLUMNS,
    PRODUCT_COLUMNS,
    commit_tables,
    conform,
    current_version,
    path_exists,
    read_current,
    read_table,
    spread,
    ts_literal,
)

RUN_TS = P.RUN_TS
LOG = logging.getLogger(__name__)
IMPORT_ORDER = ["received_at", "batch_id", "position"]


def cols(names: list[str]) -> list[Column]:
    return [F.col(c) for c in names]


STORED_TABLES = ("listings", "products", "product_links")


class CatalogState:
    """The stored tables of one catalog: initial tables from a folder, then committed versions.

    Every job that names the same ``state_root`` goes on from the last committed version.
    """

    def __init__(self, spark: SparkSession, state_root: str, initial_root: str | None = None,
                 from_start: bool = False):
        self.spark = spark
        self.state_root = state_root
        self.initial_root = initial_root
        # From the start: read the initial tables and no earlier results, but commit as usual,
        # so a replay of everything replaces the committed state in one new version.
        self.from_start = from_start

    def table(self, name: str) -> DataFrame:
        """A stored table as it is now."""
        committed = self.previous(name)
        return read_table(self.spark, self.initial_root, name) if committed is None else spread(committed)

    def previous(self, name: str) -> DataFrame | None:
        """A table of the committed state, or None if no version has it yet."""
        if self.from_start:
            return None
        try:
            return read_current(self.spark, self.state_root, name)
        except FileNotFoundError:
            return None

    def applied(self) -> DataFrame | None:
        """``unit`` of every import line applied so far."""
        return self.previous("applied")

    def loaded_runs(self, feed: str) -> DataFrame | None:
        """``run`` of every run of a feed loaded so far."""
        runs = self.previous("runs")
        return None if runs is None else runs.where(F.col("feed") == feed).select("run")

    def commit(self, tables: dict[str, DataFrame], appended: dict[str, DataFrame] | None = None) -> str:
        """Commit changed tables and added rows; all other tables stay as they are, without a copy."""
        tables, appended = dict(tables), dict(appended or {})
        if self.from_start:
            tables, appended = {**tables, **appended}, {}
        first = current_version(self.spark, self.state_root) is None
        return commit_tables(self.state_root, tables, appended, self._initial_places(tables) if first else None, self.spark)

    def open(self) -> str:
        """The current version; the first one only points at the initial tables."""
        return current_version(self.spark, self.state_root) or commit_tables(
            self.state_root, {}, places=self._initial_places({}), spark=self.spark)

    def _initial_places(self, without) -> dict[str, str]:
        places = {name: f"{self.initial_root.rstrip('/')}/{name}.parquet" for name in STORED_TABLES if name not in without}
        return {name: place for name, place in places.items() if path_exists(self.spark, place)}


def _not_applied(rows: DataFrame, applied: DataFrame | None, key: str) -> DataFrame:
    if applied is None:
        return rows
    return rows.join(applied.select(F.col("unit").alias(key)), key, "left_anti")


@dataclass
class Feed:
    """Rows of one feed that may be merged into listings, and the landed runs they came with.

    ``landed`` has one row per run, also for runs that gave no rows: ``run``, ``landed_at``
    and ``rows_read``.  ``run`` names the column of ``rows`` that holds a row's run.
    """

    name: str
    rows: DataFrame
    landed: DataFrame
    run: str
    order: list[str]
    columns: list[str]


def _landed(units: DataFrame, read: DataFrame, run: str, landed_at: str | None) -> DataFrame:
    """Runs that occur in ``units``, with the number of their rows in ``read``."""
    when = F.max(landed_at) if landed_at else F.max(F.lit(None).cast("timestamp"))
    runs = units.groupBy(F.col(run).cast("string").alias("run")).agg(when.alias("landed_at"))
    counts = read.groupBy(F.col(run).cast("string").alias("run")).agg(F.count("*").alias("rows_read"))
    return runs.join(counts, "run", "left").select("run", "landed_at", F.coalesce("rows_read", F.lit(0)).cast("long").alias("rows_read"))


def ebay_feed(pages: DataFrame) -> Feed:
    """Listings of landed search responses; a run's keyword results count only without category results."""
    items = materialize(N.normalize_ebay(S.scan_ebay_pages(pages)))
    return Feed("ebay", N.select_feed_with_fallback(items), _landed(pages, items, "run_id", "fetched_at"), "run_id",
                ["fetched_at", "run_id", "request_no", "position"], FEED_COLUMNS["ebay"])


def reverb_feed(pages: DataFrame, max_pages: int = 3) -> Feed:
    """Complete listings of landed page runs."""
    items = materialize(N.normalize_reverb(S.scan_reverb_pages(pages, max_pages)))
    return Feed("reverb", N.filter_complete_listings(items), _landed(pages, items, "run_id", "fetched_at"), "run_id",
                ["run_id", "page", "position"], FEED_COLUMNS["reverb"])


def catalog_feed(spark: SparkSession, root: str, name: str) -> Feed:
    """Listings of landed catalog files: ``amazon_asin`` with page brands, or ``amazon_named``."""
    read, rows = {"amazon_asin": (P.asin_rows, P.enriched_asin_listings), "amazon_named": (P.named_rows, P.named_listings)}[name]
    files = read(spark, root)
    return Feed(name, rows(spark, root), _landed(files, files, "file_name", None), "file_name", ["file_name", "line_no"],
                FEED_COLUMNS[name])


def import_feed(spark: SparkSession, root: str) -> Feed:
    """Items of landed import files."""
    items = P.json_items(spark, root)
    return Feed("json", items, _landed(items, items, "batch_id", "received_at"), "batch_id", IMPORT_ORDER, FEED_COLUMNS["json"])


def load_feed(state: CatalogState, feed: Feed, run_ts: str) -> str | None:
    """Merge the runs of a feed that were never loaded into listings.

    Rows that break the stored table's rules are quarantined with their reasons.  Listings,
    quarantine and each run's figures are committed together, so a run counts once however
    often it is offered.  Returns the committed version, or None when every run was loaded
    before.
    """
    done = state.loaded_runs(feed.name)
    landed = feed.landed if done is None else feed.landed.join(done, "run", "left_anti")
    landed = materialize(landed)
    if landed.isEmpty():
        return None
    rows = feed.rows.withColumn("_run", F.col(feed.run).cast("string")).join(
        landed.select(F.col("run").alias("_run")), "_run", "left_semi").drop("_run")
    checked = materialize(V.validate_listings(rows))
    accepted = checked.filter("accepted").drop("accepted", "reasons")
    run = F.col(feed.run).cast("string").alias("run")
    name, run_time = F.lit(feed.name).alias("feed"), ts_literal(run_ts)
    rejected = checked.filter(~F.col("accepted")).select(name, run, F.to_json(F.struct(*rows.columns)).alias("row"), "reasons")
    counts = checked.groupBy(run).agg(F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("quarantined"))
    merged = accepted.select(run, *G.LISTING_KEY).distinct().groupBy("run").agg(F.count("*").alias("merged"))
    number = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    runs = landed.join(counts, "run", "left").join(merged, "run", "left").select(
        name, "run", "landed_at", "rows_read", number("accepted"), number("quarantined"), number("merged"),
        (F.coalesce("accepted", F.lit(0)) < 100).alias("under_100"), run_time.alias("loaded_at"))
    changed = {}
    if not accepted.isEmpty():
        changed["listings"] = G.upsert_listings(state.table("listings"), accepted, run_ts, cols(feed.order), columns=feed.columns)
    elif state.from_start:
        changed["listings"] = state.table("listings")
    return state.commit(changed, {"quarantine": rejected, "runs": runs})


def _fresh_state(spark: SparkSession, root: str, name: str) -> CatalogState:
    return CatalogState(spark, work_dir(spark, name), root)


def ebay_feed_load(spark: SparkSession, root: str) -> DataFrame:
    """Landed search responses to validated listings merged into listings (next listings table)."""
    state = _fresh_state(spark, root, "ebay-load")
    load_feed(state, ebay_feed(read_table(spark, root, "ebay_pages")), RUN_TS)
    return state.table("listings")


def reverb_feed_load(spark: SparkSession, root: str) -> DataFrame:
    state = _fresh_state(spark, root, "reverb-load")
    load_feed(state, reverb_feed(read_table(spark, root, "reverb_pages")), RUN_TS)
    return state.table("listings")


def amazon_catalog_load(spark: SparkSession, root: str) -> DataFrame:
    """Catalog CSV rows: category filter, names, page brands, then merged once into listings."""
    state = _fresh_state(spark, root, "amazon-load")
    load_feed(state, catalog_feed(spark, root, "amazon_asin"), RUN_TS)
    return state.table("listings")


def amazon_named_load(spark: SparkSession, root: str) -> DataFrame:
    state = _fresh_state(spark, root, "amazon-named-load")
    load_feed(state, catalog_feed(spark, root, "amazon_named"), RUN_TS)
    return state.table("listings")


def accepted_imports(spark: SparkSession, root: str) -> DataFrame:
    items = P.json_items(spark, root)
    accepted, _ = V.split_valid(items)
    return accepted


def upsert_listings(spark: SparkSession, root: str) -> DataFrame:
    """Accepted import items merged into listings; an empty batch leaves listings as they are."""
    batch = materialize(accepted_imports(spark, root))
    listings = read_table(spark, root, "listings")
    if batch.isEmpty():
        return listings
    nxt = G.upsert_listings(listings, batch, RUN_TS, cols(IMPORT_ORDER), columns=FEED_COLUMNS["json"])
    target = work_dir(spark, "listings")
    commit_tables(target, {"listings": nxt})
    return read_current(spark, target, "listings")


def assign_surrogate_ids(spark: SparkSession, root: str) -> DataFrame:
    batch = P.all_feeds(spark, root)
    return G.assign_surrogate_ids(read_table(spark, root, "listings"), batch, N.batch_order())


def import_batch(rows: DataFrame) -> DataFrame:
    """Import items keyed for products by the attribute key."""
    return rows.withColumn(
        "hash_key", attribute_key(F.col("brand"), F.col("title"), F.col("category"), F.col("size"), F.col("color")))


def accumulate_products(spark: SparkSession, root: str) -> DataFrame:
    batch = import_batch(accepted_imports(spark, root))
    return G.accumulate_products(read_table(spark, root, "products"), batch, RUN_TS, cols(IMPORT_ORDER))


def upsert_products(spark: SparkSession, root: str) -> DataFrame:
    batch = R.build_canonical_products(R.group_by_rule_key(scan_priced_listings(read_table(spark, root, "listings"))))
    return G.upsert_products(read_table(spark, root, "products"), batch, RUN_TS, [F.col("first_id")])


def cascade_link_deletes(spark: SparkSession, root: str) -> DataFrame:
    """Links without a dangling product or listing reference, written as the next links table."""
    links = G.cascade_link_deletes(read_table(spark, root, "product_links"), read_table(spark, root, "products"),
                                   read_table(spark, root, "listings"))
    target = work_dir(spark, "links")
    commit_tables(target, {"product_links": links})
    return read_current(spark, target, "product_links")


def rebuild_tables(listings: DataFrame, run_ts: str) -> tuple[DataFrame, DataFrame] | None:
    """Products and links rebuilt from priced listings by rule key; None when nothing is priced.

    Products are numbered duplicate groups first, then singletons, each in
    order of the group's smallest listing id; links by (canonical_id, source_id).
    """
    keyed = materialize(R.with_rule_key(scan_priced_listings(listings)))
    if keyed.isEmpty():
        return None
    golden = R.build_canonical_products(R.group_by_rule_key(keyed))
    # Only keys are sorted to number the products, not their attributes.
    groups = golden.select("hash_key", "first_id", (F.col("member_count") == 1).alias("_single"))
    numbered = dense_number(groups, [F.col("_single"), F.col("first_id")], start=1, name="id")
    run = ts_literal(run_ts)
    products = golden.join(numbered.select("hash_key", "id"), "hash_key")
    products = conform(products.withColumn("first_seen", run).withColumn("last_seen", run), PRODUCT_COLUMNS)
    links = R.build_product_links(R.with_product_ids(keyed, numbered), keyed, "canonical_id")
    links = dense_number(links, [F.col("canonical_id"), F.col("source_id")], start=1, name="id").withColumn(
        "created_at", run)
    return products, conform(links, LINK_COLUMNS)


def rebuild_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh of products and links by rule key; both tables switch together."""
    state = _fresh_state(spark, root, "rebuild")
    built = rebuild_tables(read_table(spark, root, "listings"), RUN_TS)
    if built is None:
        return state.table("products")
    products, links = built
    state.commit({"products": products, "product_links": links})
    return state.table("products")


def merge_cluster_products(state: CatalogState, members: DataFrame, run_ts: str) -> str:
    """Upsert embedding-cluster golden records, then link every kept member to its product."""
    golden = R.build_canonical_products(members)
    products = materialize(G.upsert_products(state.table("products"), golden, run_ts, [F.col("first_id")]))
    ids = products.select("hash_key", F.col("id").alias("canonical_id"))
    first = golden.select("hash_key", "first_id")
    batch = members.select("hash_key", F.col("id").alias("source_id"), "price_cents", "seller_url").join(
        first, "hash_key").join(ids, "hash_key").select(
        "canonical_id", "source_id", F.col("price_cents").cast("int").alias("price_cents"), "seller_url",
        (F.col("source_id") == F.col("first_id")).alias("is_primary"))
    links = G.upsert_links(state.table("product_links"), batch, run_ts, [F.col("source_id")], reactivate=False)
    return state.commit({"products": products, "product_links": links})


def embedding_catalog_merge(spark: SparkSession, root: str) -> DataFrame:
    """Embedding-cluster products and links merged into products and links (next products table)."""
    state = _fresh_state(spark, root, "embedding-merge")
    merge_cluster_products(state, embedding_members(spark, root), RUN_TS)
    return state.table("products")


def import_items_into(state: CatalogState, items: DataFrame, run_ts: str) -> DataFrame:
    """Load import lines into listings, products and links together.

    Rejected items touch no table and are quarantined; every accepted
    occurrence feeds products and links, not only the last.  Lines already
    applied (by batch_id and position) are skipped, so a replay counts once.
    Returns one row per line loaded so far with its acceptance, reasons and
    resulting listing and product ids.
    """
    applied = state.applied()
    lines = items.withColumn("_unit", F.concat_ws("/", "batch_id", F.col("position").cast("string")))
    fresh = _not_applied(lines, applied, "_unit")
    checked = materialize(V.validate_listings(fresh))
    accepted = checked.filter("accepted").drop("accepted", "reasons", "_unit")
    order = cols(IMPORT_ORDER)
    listings = materialize(G.upsert_listings(state.table("listings"), accepted, run_ts, order,
                                             columns=FEED_COLUMNS["json"]))
    keyed = import_batch(accepted)
    products = materialize(G.accumulate_products(state.table("products"), keyed, run_ts, order))
    with_ids = keyed.join(listings.select(*G.LISTING_KEY, F.col("id").alias("listing_id")), G.LISTING_KEY).join(
        products.select("hash_key", F.col("id").alias("canonical_id")), "hash_key")
    link_batch = with_ids.select("canonical_id", F.col("listing_id").alias("source_id"),
                                 F.col("price_cents").try_cast("int").alias("price_cents"), "seller_url",
                                 *IMPORT_ORDER)
    links = G.upsert_links(state.table("product_links"), link_batch, run_ts, order, reactivate=True)
    outcome = checked.select("batch_id", "position", "accepted", "reasons").join(
        with_ids.select("batch_id", "position", "listing_id", "canonical_id"), ["batch_id", "position"], "left")
    rejected = checked.filter(~F.col("accepted")).select(
        F.lit("json").alias("feed"), F.col("batch_id").cast("string").alias("run"),
        F.to_json(F.struct("batch_id", "position", "raw")).alias("row"), "reasons")
    state.commit(
        {"listings": listings, "products": products, "product_links": links},
        {"quarantine": rejected, "outcome": outcome, "applied": checked.select(F.col("_unit").alias("unit"))})
    return read_current(state.spark, state.state_root, "outcome")


def import_items(spark: SparkSession, root: str) -> DataFrame:
    state = _fresh_state(spark, root, "import")
    return import_items_into(state, P.json_items(spark, root), RUN_TS)


def refresh_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Main refresh: eBay and Reverb feeds into listings, embedding clusters, products, links, cluster documents.

    Each feed is loaded on its own, so a failed feed does not block the rest;
    clustering then reads the refreshed listings.  Returns the rebuilt cluster
    document target.
    """
    from shelfspark.operators import clustering as C
    from shelfspark.operators import documents as D
    from shelfspark.operators.embed import hashed_trigram_encoder
    from shelfspark.plans.resolution import SIMILARITY_THRESHOLD

    state = _fresh_state(spark, root, "refresh")
    for build, table in ((ebay_feed, "ebay_pages"), (reverb_feed, "reverb_pages")):
        try:
            feed = build(read_table(spark, root, table))
        except (PySparkException, Py4JError) as err:  # an unreadable feed must not stop the others
            LOG.warning("feed could not be read, continuing with the others: %s", err)
            continue
        load_feed(state, feed, RUN_TS)
    listings = state.table("listings")
    vectors = read_table(spark, root, "listing_vectors")
    priced = scan_priced_listings(listings).join(vectors.select(F.col("listing_id").alias("id")), "id", "left_semi")
    clusters = materialize(C.cluster_by_leader(priced, vectors, SIMILARITY_THRESHOLD))
    kept = R.drop_same_price_offers(clusters.join(priced.select("id", "price_cents"), "id"))
    members = kept.select("id", "hash_key", "leader_id").join(priced, "id")
    merge_cluster_products(state, members, RUN_TS)
    docs = D.cluster_documents(kept.select("id", "hash_key", "leader_id"), listings, hashed_trigram_encoder())
    target = work_dir(spark, "cluster-target")
    commit_tables(target, {"documents": docs})
    return read_current(spark, target, "documents")


# Reference SQL (DuckDB, tables registered as views by name) for the queries it can state exactly.
LIVE_LINKS_SQL = """
SELECT k.id, k.canonical_id, k.source_id, k.is_primary, k.price_cents, k.seller_url, k.active, k.created_at
FROM product_links k
WHERE (k.canonical_id IS NULL OR k.canonical_id IN (SELECT id FROM products))
  AND (k.source_id IS NULL OR k.source_id IN (SELECT id FROM listings))
"""

# Accepted import items merged into listings on the natural key; the last row per key wins.
UPSERTED_LISTINGS_SQL = P._CHECKED_IMPORTS_SQL + r""",
acc AS (SELECT *, row_number() OVER (ORDER BY received_at, batch_id, position) AS seq FROM checked
        WHERE len(reasons) = 0 AND marketplace_code IS NOT NULL AND source_item_id IS NOT NULL),
last AS (SELECT marketplace_code, source_item_id, arg_max(acc, seq) AS r, min(seq) AS first_seq
         FROM acc GROUP BY marketplace_code, source_item_id),
m AS (SELECT max(id) AS mx FROM listings),
updated AS (
  SELECT l.id, l.marketplace_code, l.source_item_id,
    CASE WHEN k.r IS NULL THEN l.title ELSE k.r.title END AS title,
    CASE WHEN k.r IS NULL THEN l.brand ELSE k.r.brand END AS brand,
    CASE WHEN k.r IS NULL THEN l.condition ELSE k.r.condition END AS condition,
    CASE WHEN k.r IS NULL THEN l.price_cents ELSE CAST(k.r.price_cents AS INTEGER) END AS price_cents,
    CASE WHEN k.r IS NULL THEN l.currency ELSE k.r.currency END AS currency,
    CASE WHEN k.r IS NULL THEN l.image_url ELSE k.r.image_url END AS image_url,
    CASE WHEN k.r IS NULL THEN l.seller_url ELSE k.r.seller_url END AS seller_url,
    CASE WHEN k.r IS NULL THEN l.size ELSE k.r.size END AS size,
    CASE WHEN k.r IS NULL THEN l.color ELSE k.r.color END AS color,
    CASE WHEN k.r IS NULL THEN l.category ELSE k.r.category END AS category,
    CASE WHEN k.r IS NULL THEN l.raw ELSE k.r.raw END AS raw,
    l.first_seen,
    CASE WHEN k.r IS NULL THEN l.updated_at ELSE TIMESTAMPTZ '2026-07-01 00:00:00+00' END AS updated_at
  FROM listings l LEFT JOIN last k USING (marketplace_code, source_item_id)),
inserted AS (
  SELECT (SELECT mx FROM m) + row_number() OVER (ORDER BY first_seq) AS id, k.marketplace_code, k.source_item_id,
    k.r.title, k.r.brand, k.r.condition, CAST(k.r.price_cents AS INTEGER) AS price_cents, k.r.currency, k.r.image_url,
    k.r.seller_url, k.r.size, k.r.color, k.r.category, k.r.raw,
    TIMESTAMPTZ '2026-07-01 00:00:00+00' AS first_seen, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS updated_at
  FROM last k ANTI JOIN listings l USING (marketplace_code, source_item_id))
SELECT * FROM updated UNION ALL SELECT * FROM inserted
"""

# Accepted import items folded into products by attribute key: lowest price, first non-NULL attributes.
ACCUMULATED_PRODUCTS_SQL = r"""
WITH p AS (SELECT *, CASE WHEN json_valid(item) AND json_type(item) = 'OBJECT' THEN item::JSON END AS j FROM json_imports),
items AS (
SELECT batch_id, position, received_at,
  CASE WHEN json_type(j, '$.marketplace_code') = 'VARCHAR' THEN json_extract_string(j, '$.marketplace_code') END AS marketplace_code,
  CASE WHEN json_type(j, '$.source_item_id') = 'VARCHAR' THEN json_extract_string(j, '$.source_item_id') END AS source_item_id,
  CASE WHEN json_type(j, '$.title') = 'VARCHAR' THEN json_extract_string(j, '$.title') END AS title,
  CASE WHEN json_type(j, '$.brand') = 'VARCHAR' THEN json_extract_string(j, '$.brand') END AS brand,
  CASE WHEN json_type(j, '$.price_cents') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.price_cents') AS BIGINT)
       WHEN json_type(j, '$.price_cents') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.price_cents'), '-?[0-9]+')
       THEN TRY_CAST(json_extract_string(j, '$.price_cents') AS BIGINT) END AS price_cents,
  CASE WHEN json_type(j, '$.currency') = 'VARCHAR' THEN json_extract_string(j, '$.currency') END AS currency,
  CASE WHEN json_type(j, '$.image_url') = 'VARCHAR' THEN json_extract_string(j, '$.image_url') END AS image_url,
  CASE WHEN json_type(j, '$.seller_url') = 'VARCHAR' THEN json_extract_string(j, '$.seller_url') END AS seller_url,
  CASE WHEN json_type(j, '$.size') = 'VARCHAR' THEN json_extract_string(j, '$.size') END AS size,
  CASE WHEN json_type(j, '$.color') = 'VARCHAR' THEN json_extract_string(j, '$.color') END AS color,
  CASE WHEN json_type(j, '$.category') = 'VARCHAR' THEN json_extract_string(j, '$.category') END AS category
FROM p),
acc AS (
  SELECT *, row_number() OVER (ORDER BY received_at, batch_id, position) AS seq,
    sha256(lower(regexp_replace(coalesce(brand, ''), '^\s+|\s+$', '', 'g')) || '|' || lower(regexp_replace(coalesce(title, ''), '^\s+|\s+$', '', 'g')) || '|' ||
           lower(regexp_replace(coalesce(category, ''), '^\s+|\s+$', '', 'g')) || '|' || lower(regexp_replace(coalesce(size, ''), '^\s+|\s+$', '', 'g')) || '|' ||
           lower(regexp_replace(coalesce(color, ''), '^\s+|\s+$', '', 'g'))) AS hash_key
  FROM items
  WHERE marketplace_code IS NOT NULL AND source_item_id IS NOT NULL AND title IS NOT NULL AND seller_url IS NOT NULL
    AND coalesce(price_cents, 0) >= 0 AND coalesce(price_cents, 0) <= 2147483647
    AND (currency IS NULL OR length(currency) = 3)),
agg AS (
  SELECT hash_key, min(price_cents) AS minp, min(seq) AS first_seq,
    arg_min(image_url, seq) FILTER (WHERE image_url IS NOT NULL) AS f_image_url,
    arg_min(brand, seq) FILTER (WHERE brand IS NOT NULL) AS f_brand,
    arg_min(title, seq) FILTER (WHERE title IS NOT NULL) AS f_title,
    arg_min(category, seq) FILTER (WHERE category IS NOT NULL) AS f_category,
    arg_min(currency, seq) FILTER (WHERE currency IS NOT NULL) AS f_currency,
    arg_min({'s': size, 'c': color}, seq) AS sc
  FROM acc GROUP BY hash_key)
SELECT p.id, p.hash_key,
  CASE WHEN a.hash_key IS NULL THEN p.brand ELSE coalesce(p.brand, a.f_brand) END AS brand,
  CASE WHEN a.hash_key IS NULL THEN p.title ELSE coalesce(p.title, a.f_title) END AS title,
  CASE WHEN a.hash_key IS NULL THEN p.category ELSE coalesce(p.category, a.f_category) END AS category,
  p.size_norm, p.color_norm,
  CASE WHEN a.hash_key IS NULL THEN p.image_url ELSE coalesce(p.image_url, a.f_image_url) END AS image_url,
  CASE WHEN a.hash_key IS NULL THEN p.min_price_cents ELSE CAST(least(p.min_price_cents, a.minp) AS INTEGER) END AS min_price_cents,
  CASE WHEN a.hash_key IS NULL THEN p.currency ELSE coalesce(p.currency, a.f_currency) END AS currency,
  p.first_seen,
  CASE WHEN a.hash_key IS NULL THEN p.last_seen ELSE TIMESTAMPTZ '2026-07-01 00:00:00+00' END AS last_seen
FROM products p LEFT JOIN agg a USING (hash_key)
UNION ALL
SELECT (SELECT max(id) FROM products) + row_number() OVER (ORDER BY a.first_seq), a.hash_key, a.f_brand, a.f_title,
  a.f_category, nullif(lower(regexp_replace(a.sc.s, '^\s+|\s+$', '', 'g')), ''), nullif(lower(regexp_replace(a.sc.c, '^\s+|\s+$', '', 'g')), ''), a.f_image_url,
  CAST(a.minp AS INTEGER), a.f_currency, TIMESTAMPTZ '2026-07-01 00:00:00+00', TIMESTAMPTZ '2026-07-01 00:00:00+00'
FROM agg a ANTI JOIN products p USING (hash_key)
"""

# New natural keys of the unioned feeds numbered after the largest id in first-row order.
SURROGATE_IDS_SQL = P._ALL_FEEDS_SQL + r""",
firsts AS (
  SELECT marketplace_code, source_item_id,
    min({'n': seq_ts IS NOT NULL, 't': seq_ts, 'f': feed, 'r': item_ref}) AS first
  FROM unioned WHERE marketplace_code IS NOT NULL AND source_item_id IS NOT NULL
  GROUP BY marketplace_code, source_item_id)
SELECT f.marketplace_code, f.source_item_id, l.id, false AS is_new
FROM firsts f JOIN listings l USING (marketplace_code, source_item_id)
UNION ALL
SELECT marketplace_code, source_item_id, (SELECT max(id) FROM listings) + row_number() OVER (ORDER BY first) AS id,
  true AS is_new
FROM (SELECT * FROM firsts f ANTI JOIN listings l USING (marketplace_code, source_item_id))
"""

# Feed loads: the feed's validated rows merged into listings, writing only the feed's own columns.
EBAY_LOAD_SQL = P._EBAY_ITEMS_SQL + r""",
ebay_complete AS (SELECT * FROM ebay WHERE length(source_item_id) > 0 AND length(title) > 0 AND length(seller_url) > 0),
flags AS (SELECT run_id, bool_or(mode = 'category') AS has_cat FROM ebay_complete GROUP BY run_id),
batch_rows AS (SELECT * FROM ebay_complete JOIN flags USING (run_id) WHERE mode = CASE WHEN has_cat THEN 'category' ELSE 'keyword' END),
acc AS (SELECT *, row_number() OVER (ORDER BY fetched_at, run_id, request_no, position) AS seq FROM batch_rows
        WHERE len(list_filter([
      CASE WHEN marketplace_code IS NULL THEN 'missing_marketplace_code' END,
      CASE WHEN source_item_id IS NULL THEN 'missing_source_item_id' END,
      CASE WHEN title IS NULL THEN 'missing_title' END,
      CASE WHEN seller_url IS NULL THEN 'missing_seller_url' END,
      CASE WHEN price_cents < 0 THEN 'negative_price' END,
      CASE WHEN price_cents > 2147483647 THEN 'price_out_of_range' END,
      CASE WHEN currency IS NOT NULL AND length(currency) <> 3 THEN 'bad_currency' END], lambda r: r IS NOT NULL)) = 0 AND marketplace_code IS NOT NULL AND source_item_id IS NOT NULL),
last AS (SELECT marketplace_code, source_item_id, arg_max({'title': title, 'brand': brand, 'condition': condition, 'price_cents': price_cents, 'currency': currency, 'image_url': image_url, 'seller_url': seller_url}, seq) AS r, min(seq) AS first_seq
         FROM acc GROUP BY marketplace_code, source_item_id),
updated AS (
  SELECT l.id, l.marketplace_code, l.source_item_id, CASE WHEN k.r IS NULL THEN l.title ELSE k.r.title END AS title, CASE WHEN k.r IS NULL THEN l.brand ELSE k.r.brand END AS brand, CASE WHEN k.r IS NULL THEN l.condition ELSE k.r.condition END AS condition, CASE WHEN k.r IS NULL THEN l.price_cents ELSE CAST(k.r.price_cents AS INTEGER) END AS price_cents, CASE WHEN k.r IS NULL THEN l.currency ELSE k.r.currency END AS currency, CASE WHEN k.r IS NULL THEN l.image_url ELSE k.r.image_url END AS image_url, CASE WHEN k.r IS NULL THEN l.seller_url ELSE k.r.seller_url END AS seller_url, l.size, l.color, l.category, l.raw, l.first_seen,
    CASE WHEN k.r IS NULL THEN l.updated_at ELSE TIMESTAMPTZ '2026-07-01 00:00:00+00' END AS updated_at
  FROM listings l LEFT JOIN last k USING (marketplace_code, source_item_id)),
inserted AS (
  SELECT (SELECT max(id) FROM listings) + row_number() OVER (ORDER BY first_seq) AS id, k.marketplace_code,
    k.source_item_id, k.r.title AS title, k.r.brand AS brand, k.r.condition AS condition, CAST(k.r.price_cents AS INTEGER) AS price_cents, k.r.currency AS currency, k.r.image_url AS image_url, k.r.seller_url AS seller_url, CAST(NULL AS VARCHAR) AS size, CAST(NULL AS VARCHAR) AS color, CAST(NULL AS VARCHAR) AS category, CAST(NULL AS VARCHAR) AS raw, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS first_seen, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS updated_at
  FROM last k ANTI JOIN listings l USING (marketplace_code, source_item_id))
SELECT * FROM updated UNION ALL SELECT * FROM inserted
"""

REVERB_LOAD_SQL = "WITH " + P._REVERB_ITEMS_SQL + r""",
batch_rows AS (SELECT * FROM reverb WHERE length(source_item_id) > 0 AND length(title) > 0 AND length(seller_url) > 0),
acc AS (SELECT *, row_number() OVER (ORDER BY run_id, page, position) AS seq FROM batch_rows
        WHERE len(list_filter([
      CASE WHEN marketplace_code IS NULL THEN 'missing_marketplace_code' END,
      CASE WHEN source_item_id IS NULL THEN 'missing_source_item_id' END,
      CASE WHEN title IS NULL THEN 'missing_title' END,
      CASE WHEN seller_url IS NULL THEN 'missing_seller_url' END,
      CASE WHEN price_cents < 0 THEN 'negative_price' END,
      CASE WHEN price_cents > 2147483647 THEN 'price_out_of_range' END,
      CASE WHEN currency IS NOT NULL AND length(currency) <> 3 THEN 'bad_currency' END], lambda r: r IS NOT NULL)) = 0 AND marketplace_code IS NOT NULL AND source_item_id IS NOT NULL),
last AS (SELECT marketplace_code, source_item_id, arg_max({'title': title, 'brand': brand, 'condition': condition, 'price_cents': price_cents, 'currency': currency, 'image_url': image_url, 'seller_url': seller_url}, seq) AS r, min(seq) AS first_seq
         FROM acc GROUP BY marketplace_code, source_item_id),
updated AS (
  SELECT l.id, l.marketplace_code, l.source_item_id, CASE WHEN k.r IS NULL THEN l.title ELSE k.r.title END AS title, CASE WHEN k.r IS NULL THEN l.brand ELSE k.r.brand END AS brand, CASE WHEN k.r IS NULL THEN l.condition ELSE k.r.condition END AS condition, CASE WHEN k.r IS NULL THEN l.price_cents ELSE CAST(k.r.price_cents AS INTEGER) END AS price_cents, CASE WHEN k.r IS NULL THEN l.currency ELSE k.r.currency END AS currency, CASE WHEN k.r IS NULL THEN l.image_url ELSE k.r.image_url END AS image_url, CASE WHEN k.r IS NULL THEN l.seller_url ELSE k.r.seller_url END AS seller_url, l.size, l.color, l.category, l.raw, l.first_seen,
    CASE WHEN k.r IS NULL THEN l.updated_at ELSE TIMESTAMPTZ '2026-07-01 00:00:00+00' END AS updated_at
  FROM listings l LEFT JOIN last k USING (marketplace_code, source_item_id)),
inserted AS (
  SELECT (SELECT max(id) FROM listings) + row_number() OVER (ORDER BY first_seq) AS id, k.marketplace_code,
    k.source_item_id, k.r.title AS title, k.r.brand AS brand, k.r.condition AS condition, CAST(k.r.price_cents AS INTEGER) AS price_cents, k.r.currency AS currency, k.r.image_url AS image_url, k.r.seller_url AS seller_url, CAST(NULL AS VARCHAR) AS size, CAST(NULL AS VARCHAR) AS color, CAST(NULL AS VARCHAR) AS category, CAST(NULL AS VARCHAR) AS raw, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS first_seen, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS updated_at
  FROM last k ANTI JOIN listings l USING (marketplace_code, source_item_id))
SELECT * FROM updated UNION ALL SELECT * FROM inserted
"""

NAMED_CATALOG_LOAD_SQL = P._CATALOG_SQL + r""",
named AS (
  SELECT *, replace(regexp_extract(substr(actual_price, length(sym) + 1), '^([0-9][0-9,]*(\.[0-9]+)?)', 1), ',', '') AS a
  FROM (SELECT *, regexp_extract(actual_price, '^([^0-9]*)', 1) AS sym FROM rows WHERE starts_with(file_name, 'Named Catalog'))),
batch_rows AS (SELECT file_name, line_no, 'amazon' AS marketplace_code, name AS source_item_id, name AS title,
       CASE WHEN length(a) > 0 THEN TRY_CAST(round_even(CAST(a AS DOUBLE) * 100, 0) AS BIGINT) END AS price_cents,
       CASE sym WHEN '₹' THEN 'INR' WHEN '$' THEN 'USD' WHEN '£' THEN 'GBP' WHEN '€' THEN 'EUR' END AS currency,
       image AS image_url, link AS seller_url, main_category AS category FROM named),
acc AS (SELECT *, row_number() OVER (ORDER BY file_name, line_no) AS seq FROM batch_rows
        WHERE len(list_filter([
      CASE WHEN marketplace_code IS NULL THEN 'missing_marketplace_code' END,
      CASE WHEN source_item_id IS NULL THEN 'missing_source_item_id' END,
      CASE WHEN title IS NULL THEN 'missing_title' END,
      CASE WHEN seller_url IS NULL THEN 'missing_seller_url' END,
      CASE WHEN price_cents < 0 THEN 'negative_price' END,
      CASE WHEN price_cents > 2147483647 THEN 'price_out_of_range' END,
      CASE WHEN currency IS NOT NULL AND length(currency) <> 3 THEN 'bad_currency' END], lambda r: r IS NOT NULL)) = 0 AND marketplace_code IS NOT NULL AND source_item_id IS NOT NULL),
last AS (SELECT marketplace_code, source_item_id, arg_max({'title': title, 'price_cents': price_cents, 'currency': currency, 'image_url': image_url, 'seller_url': seller_url, 'category': category}, seq) AS r, min(seq) AS first_seq
         FROM acc GROUP BY marketplace_code, source_item_id),
updated AS (
  SELECT l.id, l.marketplace_code, l.source_item_id, CASE WHEN k.r IS NULL THEN l.title ELSE k.r.title END AS title, l.brand, l.condition, CASE WHEN k.r IS NULL THEN l.price_cents ELSE CAST(k.r.price_cents AS INTEGER) END AS price_cents, CASE WHEN k.r IS NULL THEN l.currency ELSE k.r.currency END AS currency, CASE WHEN k.r IS NULL THEN l.image_url ELSE k.r.image_url END AS image_url, CASE WHEN k.r IS NULL THEN l.seller_url ELSE k.r.seller_url END AS seller_url, l.size, l.color, CASE WHEN k.r IS NULL THEN l.category ELSE k.r.category END AS category, l.raw, l.first_seen,
    CASE WHEN k.r IS NULL THEN l.updated_at ELSE TIMESTAMPTZ '2026-07-01 00:00:00+00' END AS updated_at
  FROM listings l LEFT JOIN last k USING (marketplace_code, source_item_id)),
inserted AS (
  SELECT (SELECT max(id) FROM listings) + row_number() OVER (ORDER BY first_seq) AS id, k.marketplace_code,
    k.source_item_id, k.r.title AS title, CAST(NULL AS VARCHAR) AS brand, CAST(NULL AS VARCHAR) AS condition, CAST(k.r.price_cents AS INTEGER) AS price_cents, k.r.currency AS currency, k.r.image_url AS image_url, k.r.seller_url AS seller_url, CAST(NULL AS VARCHAR) AS size, CAST(NULL AS VARCHAR) AS color, k.r.category AS category, CAST(NULL AS VARCHAR) AS raw, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS first_seen, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS updated_at
  FROM last k ANTI JOIN listings l USING (marketplace_code, source_item_id))
SELECT * FROM updated UNION ALL SELECT * FROM inserted
"""

# Per import line: its verdict, and for accepted lines the listing and product ids after the load.
IMPORT_OUTCOME_SQL = f"""
SELECT v.batch_id, v.position, v.accepted, v.reasons,
  CASE WHEN v.accepted THEN l.id END AS listing_id,
  CASE WHEN v.accepted THEN p.id END AS canonical_id
FROM ({P.IMPORT_VERDICTS_SQL}) v
JOIN ({P.IMPORT_ITEMS_SQL}) i USING (batch_id, position)
LEFT JOIN ({UPSERTED_LISTINGS_SQL}) l
  ON v.accepted AND l.marketplace_code = i.marketplace_code AND l.source_item_id = i.source_item_id
LEFT JOIN ({ACCUMULATED_PRODUCTS_SQL}) p
  ON v.accepted AND p.hash_key = sha256(
    lower(regexp_replace(coalesce(i.brand, ''), '^\\s+|\\s+$', '', 'g')) || '|' ||
    lower(regexp_replace(coalesce(i.title, ''), '^\\s+|\\s+$', '', 'g')) || '|' ||
    lower(regexp_replace(coalesce(i.category, ''), '^\\s+|\\s+$', '', 'g')) || '|' ||
    lower(regexp_replace(coalesce(i.size, ''), '^\\s+|\\s+$', '', 'g')) || '|' ||
    lower(regexp_replace(coalesce(i.color, ''), '^\\s+|\\s+$', '', 'g')))
"""
