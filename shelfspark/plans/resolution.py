"""Entity-resolution jobs: key grouping, golden records, links, vectors and leader clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators import clustering as C
from shelfspark.operators import embed as M
from shelfspark.operators import resolve as R
from shelfspark.operators import similarity as Y
from shelfspark.session import materialize
from shelfspark.sources.listings import scan_priced_listings as priced_rows
from shelfspark.tables import read_table, ts_literal

# Cosine similarity at which two listing vectors count as the same product.
SIMILARITY_THRESHOLD = 0.8
# Listings first seen before this count as known products.
NEW_FROM = "2026-04-01T00:00:00Z"


def priced(spark: SparkSession, root: str) -> DataFrame:
    return priced_rows(read_table(spark, root, "listings"))


def rule_groups(spark: SparkSession, root: str) -> DataFrame:
    return R.group_by_rule_key(priced(spark, root))


def group_by_rule_key(spark: SparkSession, root: str) -> DataFrame:
    return rule_groups(spark, root).select("id", "hash_key", "image_host", "group_size")


def group_by_attribute_key(spark: SparkSession, root: str) -> DataFrame:
    return R.group_by_attribute_key(read_table(spark, root, "listings")).select("id", "attr_key", "group_size")


def canonical_strings(spark: SparkSession, root: str) -> DataFrame:
    return R.canonical_strings(priced(spark, root))


def embed_listings(spark: SparkSession, root: str) -> DataFrame:
    """Each priced listing's canonical string and its 384-value vector from the default encoder."""
    return M.embed_listings(priced(spark, root))


def build_canonical_products(spark: SparkSession, root: str) -> DataFrame:
    return R.build_canonical_products(rule_groups(spark, root)).drop("first_id")


def build_product_links(spark: SparkSession, root: str) -> DataFrame:
    return R.build_product_links(rule_groups(spark, root))


def dedupe_statistics(spark: SparkSession, root: str) -> DataFrame:
    return R.dedupe_statistics(rule_groups(spark, root))


def scale_prices_in_group(spark: SparkSession, root: str) -> DataFrame:
    return R.scale_prices_in_group(rule_groups(spark, root))


def similar_pairs(spark: SparkSession, root: str) -> DataFrame:
    """All listing-vector pairs with cosine >= 0.8, exactly."""
    return Y.similar_pairs(read_table(spark, root, "listing_vectors"), SIMILARITY_THRESHOLD)


def similar_pairs_approx(spark: SparkSession, root: str) -> DataFrame:
    """Banded hyperplane self-join of listing vectors at 0.8, every reported pair rechecked."""
    return Y.similar_pairs_approx(read_table(spark, root, "listing_vectors"), SIMILARITY_THRESHOLD)


def clustered_listings(spark: SparkSession, root: str) -> DataFrame:
    """Priced listings that have a vector, with their vectors."""
    vectors = read_table(spark, root, "listing_vectors")
    return priced(spark, root).join(vectors.withColumnRenamed("listing_id", "id"), "id", "left_semi")


def leader_clusters(spark: SparkSession, root: str, threshold: float = SIMILARITY_THRESHOLD) -> DataFrame:
    """(id, leader_id, hash_key) for every priced listing with a vector."""
    return materialize(C.cluster_by_leader(clustered_listings(spark, root), read_table(spark, root, "listing_vectors"), threshold))


def match_new_listings(spark: SparkSession, root: str) -> DataFrame:
    """Listings that arrived from ``NEW_FROM`` on, matched to the clusters that the older ones form."""
    members = clustered_listings(spark, root).join(read_table(spark, root, "listings").select("id", "first_seen"), "id")
    vectors = Y.usable_vectors(read_table(spark, root, "listing_vectors"), "listing_id", "embedding")
    rows = materialize(vectors.join(members.select("id", (F.col("first_seen") >= ts_literal(NEW_FROM)).alias("new")), "id"))
    known = rows.where("not new").select("id", "vec")
    leaders = C.lead_in_order(known, SIMILARITY_THRESHOLD).where("leader_id = id").select("id")
    return C.match_to_leaders(rows.where("new").select("id", "vec"), materialize(known.join(leaders, "id")), SIMILARITY_THRESHOLD)


def resolution_agreement(spark: SparkSession, root: str) -> DataFrame:
    """For each two ways of grouping duplicates, how many listing pairs both join and how many only one."""
    methods = {
        "rule": R.with_rule_key(priced(spark, root)).select("id", F.col("hash_key").alias("rule")),
        "attribute": R.with_attribute_key(read_table(spark, root, "listings")).select("id", F.col("attr_key").alias("attribute")),
        "embedding": leader_clusters(spark, root).select("id", F.col("hash_key").alias("embedding")),
    }
    names = list(methods)
    every = [
        R.pair_agreement(methods[a].join(methods[b], "id"), a, b) for i, a in enumerate(names) for b in names[i + 1 :]
    ]
    return every[0].unionByName(every[1]).unionByName(every[2])


def cluster_by_leader(spark: SparkSession, root: str) -> DataFrame:
    return leader_clusters(spark, root)


def kept_offers(spark: SparkSession, root: str) -> DataFrame:
    """Cluster members left after keeping one listing per (cluster, price)."""
    clusters = leader_clusters(spark, root)
    with_price = clusters.join(priced(spark, root).select("id", "price_cents"), "id")
    return R.drop_same_price_offers(with_price)


def drop_same_price_offers(spark: SparkSession, root: str) -> DataFrame:
    return kept_offers(spark, root).select("id", "hash_key", "leader_id", "price_cents")


def embedding_members(spark: SparkSession, root: str) -> DataFrame:
    kept = kept_offers(spark, root).select("id", "hash_key", "leader_id")
    return kept.join(priced(spark, root), "id")


def embedding_canonical_products(spark: SparkSession, root: str) -> DataFrame:
    return R.build_canonical_products(embedding_members(spark, root)).drop("first_id")

# Reference SQL (DuckDB, tables registered as views by name) for the queries it can state exactly.
# Attribute keys: SHA-256 of five trimmed, lower-cased attributes, with group sizes.
ATTRIBUTE_KEYS_SQL = r"""
WITH k AS (
  SELECT id, sha256(
    lower(regexp_replace(coalesce(brand, ''), '^\s+|\s+$', '', 'g')) || '|' ||
    lower(regexp_replace(coalesce(title, ''), '^\s+|\s+$', '', 'g')) || '|' ||
    lower(regexp_replace(coalesce(category, ''), '^\s+|\s+$', '', 'g')) || '|' ||
    lower(regexp_replace(coalesce(size, ''), '^\s+|\s+$', '', 'g')) || '|' ||
    lower(regexp_replace(coalesce(color, ''), '^\s+|\s+$', '', 'g'))) AS attr_key
  FROM listings)
SELECT id, attr_key, count(*) OVER (PARTITION BY attr_key) AS group_size FROM k
"""

# Canonical strings of priced listings and their parts.
CANONICAL_STRINGS_SQL = r"""
WITH p AS (
  SELECT id,
    trim(regexp_replace(regexp_replace(lower(coalesce(brand, '')), '[^a-z0-9 ]', '', 'g'), ' +', ' ', 'g')) AS brand_part,
    trim(regexp_replace(regexp_replace(lower(coalesce(title, '')), '[^a-z0-9 ]', '', 'g'), ' +', ' ', 'g')) AS title_part,
    coalesce(size, 'None') AS size_part
  FROM listings WHERE price_cents > 0)
SELECT id, brand_part, title_part, size_part, brand_part || '|' || title_part || '|' || size_part AS canonical FROM p
"""

# Every pair of listing vectors at cosine 0.8 or more (all pairs, compared exactly).
SIMILAR_PAIRS_SQL = r"""
WITH v AS (SELECT listing_id AS id, CAST(embedding AS DOUBLE[]) AS e FROM listing_vectors),
u AS (SELECT id, e, sqrt(list_sum(list_transform(e, lambda x: x * x))) AS nrm FROM v),
p AS (SELECT x.id AS a, y.id AS b,
        list_sum(list_transform(list_zip(x.e, y.e), lambda t: t[1] * t[2])) / (x.nrm * y.nrm) AS cosine
      FROM u x JOIN u y ON x.id < y.id WHERE x.nrm > 0 AND y.nrm > 0)
SELECT a, b, cosine FROM p WHERE cosine >= 0.8
"""
