"""Entity resolution by keys: rule-key and attribute-key groups, golden records, links and statistics.

Group-level values (sizes, minimum ids, price ranges) come from partial
aggregations joined back to member rows rather than from windows, so a hot key
is combined map-side and the join back is split by adaptive skew handling.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.text import (
    attribute_key,
    canonical_part,
    canonical_size,
    image_host,
    rule_key,
)
from shelfspark.tables import ts_literal


def with_rule_key(priced: DataFrame) -> DataFrame:
    """Add ``image_host`` and ``hash_key`` (MD5 of cleaned brand | cleaned title | host)."""
    host = image_host(F.col("image_url"))
    return priced.withColumn("image_host", host).withColumn(
        "hash_key", rule_key(F.col("brand"), F.col("title"), F.col("image_host"))
    )


def group_stats(members: DataFrame, key: str = "hash_key") -> DataFrame:
    """Per group: member count and smallest member id."""
    return members.groupBy(key).agg(F.count(F.lit(1)).alias("group_size"), F.min("id").alias("first_id"))


def group_by_rule_key(priced: DataFrame) -> DataFrame:
    """Priced listings with ``hash_key``, ``image_host``, ``group_size`` and the group's ``first_id``.

    Rows that have their ``hash_key`` already keep it.  Every row has a group, so the left join
    finds the same as an inner one, but Spark leaves it out where no group value is read.
    """
    keyed = priced if "hash_key" in priced.columns else with_rule_key(priced)
    return keyed.join(group_stats(keyed), "hash_key", "left")


def with_attribute_key(listings: DataFrame) -> DataFrame:
    """Add ``attr_key``: SHA-256 of trimmed, lower-cased brand, title, category, size and color."""
    return listings.withColumn(
        "attr_key", attribute_key(F.col("brand"), F.col("title"), F.col("category"), F.col("size"), F.col("color"))
    )


def pair_agreement(keyed: DataFrame, a: str, b: str) -> DataFrame:
    """How far two groupings of the same rows agree, counted in pairs of rows; ``a`` and ``b`` are key columns.

    Pairs are never made: a group of n rows joins n * (n - 1) / 2 of them, and rows that
    share both keys form the overlaps of the groups.  Rows without one of the keys are left out.
    """
    pairs = lambda n: (F.col(n).cast("decimal(19,0)") * (F.col(n) - 1) / 2).cast("decimal(38,0)")
    overlaps = keyed.where(F.col(a).isNotNull() & F.col(b).isNotNull()).groupBy(a, b).agg(F.count("*").alias("n"))
    parts = [overlaps.select(pairs("n").alias("both"), F.col("n").alias("listings"))]
    parts += [overlaps.groupBy(key).agg(F.sum("n").alias("n")).select(pairs("n").alias(key)) for key in (a, b)]
    every = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    row = every.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("both", "listings", a, b)])
    apart = F.col(a) + F.col(b) - 2 * F.col("both")
    return row.select(
        F.lit(a).alias("method_a"), F.lit(b).alias("method_b"), F.col("listings").cast("long").alias("listings"),
        F.col("both").cast("long").alias("both"), (F.col(a) - F.col("both")).cast("long").alias("only_a"),
        (F.col(b) - F.col("both")).cast("long").alias("only_b"),
        F.when(F.col("listings") > 1, 1 - apart.cast("double") / pairs("listings").cast("double")).otherwise(1.0).alias("agreement"))


def group_by_attribute_key(listings: DataFrame) -> DataFrame:
    """All listings with ``attr_key`` and ``group_size``, the number of listings that share it."""
    keyed = with_attribute_key(listings)
    sizes = keyed.groupBy("attr_key").agg(F.count(F.lit(1)).alias("group_size"))
    return keyed.join(sizes, "attr_key")


def canonical_strings(priced: DataFrame) -> DataFrame:
    """Each listing's canonical string ``brand|title|size`` and its parts.

    Brand and title keep only a-z, 0-9 and spaces after lower-casing; size is
    raw, with NULL spelled ``None``.
    """
    return priced.select(
        "id",
        canonical_part(F.col("brand")).alias("brand_part"),
        canonical_part(F.col("title")).alias("title_part"),
        canonical_size(F.col("size")).alias("size_part"),
    ).withColumn("canonical", F.concat_ws("|", "brand_part", "title_part", "size_part"))


def build_canonical_products(members: DataFrame, key: str = "hash_key") -> DataFrame:
    """One golden record per group by the survivorship rules.

    * category, size, color and image from the lowest-id member, even if NULL;
    * price and currency from the cheapest member, ties to the lowest id;
    * the longest non-empty title, ties to the lowest id, else ``""``;
    * the most frequent non-empty brand (case-sensitive), ties to the smallest;
    * member ids ascending and non-empty seller URLs in id order.
    """
    has_title = F.col("title").isNotNull() & (F.length("title") > 0)
    has_brand = F.col("brand").isNotNull() & (F.length("brand") > 0)
    first = F.min_by(F.struct("category", "size", "color", "image_url"), "id")
    cheapest = F.min_by(
        F.struct("price_cents", "currency"),
        F.struct(F.col("price_cents").isNull().alias("u"), F.col("price_cents").alias("p"), F.col("id").alias("i")),
    )
    longest = F.max_by(F.when(has_title, F.col("title")), F.when(has_title, F.struct(F.length("title"), -F.col("id"))))
    members_sorted = F.sort_array(F.collect_list(F.struct("id", "seller_url")))
    agg = members.groupBy(key).agg(
        F.mode(F.when(has_brand, F.col("brand")), True).alias("brand"),
        longest.alias("_title"),
        first.alias("_first"),
        cheapest.alias("_cheap"),
        F.count(F.lit(1)).alias("member_count"),
        # Not read from the members' array, which jobs that store no arrays then never collect.
        F.min("id").alias("first_id"),
        members_sorted.alias("_members"),
    )
    return agg.select(
        key,
        "brand",
        F.coalesce("_title", F.lit("")).alias("title"),
        F.col("_first.category").alias("category"),
        F.col("_first.size").alias("size_norm"),
        F.col("_first.color").alias("color_norm"),
        F.col("_first.image_url").alias("image_url"),
        F.col("_cheap.price_cents").cast("int").alias("min_price_cents"),
        F.col("_cheap.currency").alias("currency"),
        "member_count",
        F.transform("_members", lambda m: m["id"]).alias("source_ids"),
        F.transform(
            F.filter("_members", lambda m: m["seller_url"].isNotNull() & (F.length(m["seller_url"]) > 0)),
            lambda m: m["seller_url"],
        ).alias("seller_urls"),
        "first_id",
    )


def fill_from_duplicates(listings: DataFrame, run_ts: str, columns: tuple[str, ...] = ("color", "category")) -> DataFrame:
    """Fill missing values of ``columns`` from priced listings with the same rule key.

    A NULL or empty value becomes the most frequent value of the group, ties to the smallest;
    groups without one leave it as it is.  A listing that gains a value gets
    ``updated_at = run_ts``.  Only listings with a gap are joined, the others pass through.
    """
    missing = lambda c: F.coalesce(F.length(c) == 0, F.lit(True))
    gap = F.coalesce(F.col("price_cents") > 0, F.lit(False)) & reduce(or_, map(missing, columns))
    usual = [F.mode(F.when(~missing(c), F.col(c)), True).alias(f"_{c}") for c in columns]
    found = with_rule_key(listings.where("price_cents > 0")).groupBy("hash_key").agg(*usual)
    open_rows = with_rule_key(listings.where(gap)).join(found, "hash_key", "left")
    gains = {c: missing(c) & F.col(f"_{c}").isNotNull() for c in columns}
    filled = {c: F.when(gain, F.col(f"_{c}")).otherwise(F.col(c)) for c, gain in gains.items()}
    filled["updated_at"] = F.when(reduce(or_, gains.values()), ts_literal(run_ts)).otherwise(F.col("updated_at"))
    return listings.where(~gap).unionByName(open_rows.withColumns(filled).select(listings.columns))


def with_product_ids(members: DataFrame, products: DataFrame) -> DataFrame:
    """``id`` of each member with ``canonical_id`` and ``first_id`` of its product (hash_key, id, first_id)."""
    ids = products.select("hash_key", F.col("id").alias("canonical_id"), "first_id")
    return members.select("hash_key", "id").join(ids, "hash_key").drop("hash_key")


def build_product_links(members: DataFrame, listings: DataFrame | None = None, key: str = "hash_key") -> DataFrame:
    """One link per member: the listing's price and URL, primary for the group's smallest id.

    Built from member rows, never from collected arrays.  With ``listings``
    given, members missing from it are skipped and values come from it.
    """
    rows = members.select(key, "id")
    if "first_id" in members.columns:
        rows = members.select(key, "id", "first_id")
    else:
        rows = rows.join(rows.groupBy(key).agg(F.min("id").alias("first_id")), key)
    if listings is not None:
        rows = rows.join(listings.select("id", "price_cents", "seller_url"), "id")
    else:
        rows = rows.join(members.select("id", "price_cents", "seller_url"), "id")
    return rows.select(
        key,
        F.col("id").alias("source_id"),
        (F.col("id") == F.col("first_id")).alias("is_primary"),
        F.col("price_cents").cast("int").alias("price_cents"),
        "seller_url",
        F.lit(True).alias("active"),
    )


def dedupe_statistics(grouped: DataFrame, key: str = "hash_key") -> DataFrame:
    """Listings, products, duplicate groups, singletons, largest group and share removed."""
    sizes = grouped.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    totals = sizes.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("listings"),
        F.count(F.lit(1)).cast("bigint").alias("products"),
        F.count_if(F.col("n") > 1).cast("bigint").alias("duplicate_groups"),
        F.count_if(F.col("n") == 1).cast("bigint").alias("singletons"),
        F.coalesce(F.max("n"), F.lit(0)).cast("bigint").alias("largest_group"),
    )
    removed = F.col("listings") - F.col("products")
    return totals.select(
        "listings", "products", "duplicate_groups", "singletons", "largest_group",
        removed.alias("rows_removed"),
        F.when(F.col("listings") == 0, F.lit(0.0))
        .otherwise(F.lit(100.0) * removed / F.col("listings")).cast("double").alias("percent_removed"),
    )


def scale_prices_in_group(grouped: DataFrame, key: str = "hash_key") -> DataFrame:
    """``(p - min) / (max - min)`` within each group; 0.0 when all prices are equal."""
    bounds = grouped.groupBy(key).agg(F.min("price_cents").alias("_lo"), F.max("price_cents").alias("_hi"))
    joined = grouped.join(bounds, key)
    span = (F.col("_hi") - F.col("_lo")).cast("double")
    scaled = F.when(span == 0, F.lit(0.0)).otherwise((F.col("price_cents") - F.col("_lo")).cast("double") / span)
    return joined.select("id", key, F.col("price_cents").cast("int").alias("price_cents"),
                         scaled.alias("normalized_price"))


def drop_same_price_offers(clustered: DataFrame, key: str = "hash_key") -> DataFrame:
    """Keep the lowest-id listing per (cluster key, price); the rest are dropped.

    One partial aggregation: ``min(struct(id, ...))`` per (key, price).
    """
    extra = [c for c in clustered.columns if c not in (key, "price_cents", "id")]
    kept = clustered.groupBy(key, "price_cents").agg(F.min(F.struct("id", *extra)).alias("_k"))
    return kept.select("_k.id", key, *[F.col(f"_k.{c}").alias(c) for c in extra], "price_cents")
