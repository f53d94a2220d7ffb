"""Search documents as tables: listing, product-offer and cluster documents, publishing and postings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.text import canonical_part, utc_iso
from shelfspark.tables import ts_literal


def listing_documents(listings: DataFrame, run_ts: str) -> DataFrame:
    """One flat document per listing, keyed ``src-<id>``, with ISO-8601 ``updated_at``."""
    url = F.col("seller_url")
    return listings.select(
        F.concat(F.lit("src-"), F.col("id").cast("string")).alias("doc_id"),
        F.col("id").alias("source_id"),
        F.coalesce("marketplace_code", F.lit("ebay")).alias("marketplace"),
        "title", "brand", "condition",
        F.col("price_cents").cast("int").alias("price_cents"),
        "currency",
        F.col("image_url").alias("image"),
        F.when(url.isNotNull() & (F.length(url) > 0), F.array(url)).otherwise(F.array().cast("array<string>"))
        .alias("seller_urls"),
        utc_iso(F.coalesce(F.col("updated_at"), ts_literal(run_ts))).alias("updated_at"),
    )


OFFER_FIELDS = ["marketplace", "price_cents", "seller_url", "condition"]


def product_offer_documents(products: DataFrame, links: DataFrame, listings: DataFrame) -> DataFrame:
    """One document per product with at least one active link to an existing listing.

    Offers carry the listing's own values in ascending listing id.  Offers are
    aggregated per product first, so the join with products reuses the
    aggregation's partitioning on the product id.
    """
    active = links.filter(F.col("active") & F.col("canonical_id").isNotNull() & F.col("source_id").isNotNull())
    offers = active.select("canonical_id", "source_id").join(
        listings.select(
            F.col("id").alias("source_id"),
            F.col("marketplace_code").alias("marketplace"),
            F.col("price_cents").cast("int").alias("price_cents"),
            "seller_url",
            "condition",
        ),
        "source_id",
    )
    per_product = offers.groupBy("canonical_id").agg(
        F.count(F.lit(1)).alias("offer_count"),
        F.sort_array(F.collect_list(F.struct("source_id", *OFFER_FIELDS))).alias("_offers"),
    )
    docs = per_product.join(products, per_product["canonical_id"] == products["id"])
    return docs.select(
        F.concat(F.lit("can-"), F.col("id").cast("string")).alias("doc_id"),
        "id", "brand", "title", "category", "image_url",
        F.col("min_price_cents").cast("int").alias("price_cents"),
        "currency",
        utc_iso(F.col("last_seen")).alias("last_seen"),
        "offer_count",
        F.transform("_offers", lambda o: F.struct(*[o[f].alias(f) for f in OFFER_FIELDS])).alias("offers"),
    )


ITEM_FIELDS = [
    ("id", "bigint"), ("marketplace_code", "string"), ("title", "string"), ("brand", "string"),
    ("condition", "string"), ("price_cents", "int"), ("currency", "string"), ("image_url", "string"),
    ("seller_url", "string"), ("size", "string"), ("color", "string"), ("category", "string"),
]


def cluster_documents(kept: DataFrame, listings: DataFrame, encoder: Callable[[Column], Column]) -> DataFrame:
    """One document per cluster key: the leader's cleaned brand and title, raw size, title vector, items.

    ``kept`` holds (id, hash_key, leader_id) of members surviving the same-price
    drop; items are their listing rows in ascending id.  When two clusters
    share a key, the smaller leader speaks for the document.
    """
    items = kept.select("id", "hash_key").join(listings.select(*[c for c, _ in ITEM_FIELDS]), "id")
    grouped = items.groupBy("hash_key").agg(
        F.sort_array(F.collect_list(F.struct(*[F.col(c).cast(t).alias(c) for c, t in ITEM_FIELDS]))).alias("items")
    )
    leaders = kept.groupBy("hash_key").agg(F.min("leader_id").alias("leader_id"))
    leader_rows = leaders.join(
        listings.select(F.col("id").alias("leader_id"), F.col("brand").alias("_b"), F.col("title").alias("_t"),
                        F.col("size").alias("_s")),
        "leader_id",
    )
    cleaned_title = canonical_part(F.col("_t"))
    heads = leader_rows.select(
        "hash_key",
        canonical_part(F.col("_b")).alias("brand"),
        cleaned_title.alias("title"),
        F.col("_s").alias("size"),
        encoder(cleaned_title).alias("title_vector"),
    )
    return heads.join(grouped, "hash_key").select(
        F.col("hash_key").alias("canonical_key"), "brand", "title", "size", "title_vector", "items"
    )


def offer_price_spread(products: DataFrame, links: DataFrame, listings: DataFrame) -> DataFrame:
    """Per product with live offers: offer counts, lowest and highest offer price, and where it is offered.

    Live offers are those of the product documents: active links from an
    existing product to an existing listing, valued from the listing.  Prices
    are compared as stored, whatever their currency.  Every figure is a partial
    aggregation, and the marketplace set is bounded by the number of shops, so
    a product with a huge share of the offers still reduces map-side.
    """
    active = links.filter(F.col("active") & F.col("canonical_id").isNotNull() & F.col("source_id").isNotNull())
    offers = active.select("canonical_id", "source_id").join(
        listings.select(F.col("id").alias("source_id"), "marketplace_code", F.col("price_cents").cast("int").alias("price")),
        "source_id",
    )
    per_product = offers.groupBy("canonical_id").agg(
        F.count(F.lit(1)).alias("offer_count"),
        F.count("price").alias("priced_offers"),
        F.min("price").alias("min_price_cents"),
        F.max("price").alias("max_price_cents"),
        F.sort_array(F.collect_set("marketplace_code")).alias("marketplaces"),
    )
    live = per_product.join(products.select(F.col("id").alias("canonical_id")), "canonical_id", "left_semi")
    return live.select(
        F.col("canonical_id").alias("product_id"),
        F.col("offer_count").cast("bigint"),
        F.col("priced_offers").cast("bigint"),
        "min_price_cents",
        "max_price_cents",
        (F.col("max_price_cents").cast("bigint") - F.col("min_price_cents").cast("bigint")).alias("price_spread_cents"),
        "marketplaces",
    )


def as_target_rows(docs: DataFrame, kind: str) -> DataFrame:
    """(doc_id, kind, body): the document's fields as one JSON object, NULL fields kept."""
    fields = [c for c in docs.columns]
    return docs.select(
        "doc_id", F.lit(kind).alias("kind"),
        F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("body"),
    )


def publish_documents(target: DataFrame | None, docs: DataFrame, mode: str = "upsert") -> DataFrame:
    """Next state of a document target of (doc_id, kind, body).

    ``upsert`` replaces whole documents by id and keeps the rest; ``replace``
    makes the target exactly ``docs``.
    """
    if mode == "replace" or target is None:
        return docs
    if mode != "upsert":
        raise ValueError(f"unknown publish mode {mode!r}")
    kept = target.join(docs.select("doc_id"), "doc_id", "left_anti")
    return kept.unionByName(docs)


def refresh_documents(target: DataFrame, changed: DataFrame, docs: DataFrame) -> DataFrame:
    """Replace the documents of changed products: ``changed`` holds their ``id``, ``docs`` what they have now.

    A changed product without a document in ``docs`` loses the one it had; all others keep theirs.
    """
    return target.join(changed.select("id"), "id", "left_anti").select(target.columns).unionByName(docs)


def export_ndjson(target: DataFrame, path: str) -> None:
    """Write the target as newline-delimited JSON bulk lines (one document per line)."""
    target.select(
        F.to_json(F.struct("doc_id", "kind", F.parse_json("body").alias("doc")), {"ignoreNullFields": "false"})
    ).write.mode("errorifexists").text(path)


def load_report(listings: DataFrame, docs: DataFrame, limit: int | None = None,
                failed_docs: DataFrame | None = None) -> DataFrame:
    """Per marketplace: source rows, documents planned under ``limit``, published and failed.

    Computing it writes nothing, so it doubles as the dry run.
    """
    source = listings.groupBy("marketplace_code").agg(F.count(F.lit(1)).alias("source_count"))
    made = docs.select("source_id").join(
        listings.select(F.col("id").alias("source_id"), "marketplace_code"), "source_id"
    ).groupBy("marketplace_code").agg(F.count(F.lit(1)).alias("_made"))
    planned = F.col("source_count") if limit is None else F.least(F.lit(limit).cast("bigint"), F.col("source_count"))
    rep = source.join(made, "marketplace_code", "left").withColumn("planned", planned.cast("bigint"))
    published = F.least(F.coalesce(F.col("_made"), F.lit(0)), F.col("planned")).cast("bigint")
    return rep.select(
        "marketplace_code",
        F.col("source_count").cast("bigint").alias("source_count"),
        "planned",
        published.alias("published"),
        (F.col("planned") - published).cast("bigint").alias("failed"),
        (F.col("source_count") < 100).alias("under_100"),
    )


WORD_RUN = r"[\p{L}\p{N}]+"


def term_postings(docs: DataFrame) -> DataFrame:
    """(field, term, doc_id, tf, length, df) for product documents.

    ``title`` is text (lower-cased letter-or-digit runs); ``brand`` and
    ``category`` are whole keywords; ``offers.marketplace`` is a lower-cased
    keyword per offer.
    """
    def nonempty(c):
        return F.when(c.isNotNull() & (F.length(c) > 0), F.array(c)).otherwise(F.array().cast("array<string>"))

    title_terms = F.transform(F.regexp_extract_all(F.coalesce("title", F.lit("")), F.lit(WORD_RUN), 0),
                              lambda t: F.lower(t))
    market_terms = F.transform(
        F.filter(F.col("offers"), lambda o: o["marketplace"].isNotNull() & (F.length(o["marketplace"]) > 0)),
        lambda o: F.lower(o["marketplace"]),
    )
    fields = docs.select(
        "doc_id",
        F.array(
            F.struct(F.lit("title").alias("field"), title_terms.alias("terms")),
            F.struct(F.lit("brand").alias("field"), nonempty(F.col("brand")).alias("terms")),
            F.struct(F.lit("category").alias("field"), nonempty(F.col("category")).alias("terms")),
            F.struct(F.lit("offers.marketplace").alias("field"), market_terms.alias("terms")),
        ).alias("f"),
    ).select("doc_id", F.inline("f"))
    with_len = fields.select("doc_id", "field", F.size("terms").cast("bigint").alias("length"), F.explode("terms").alias("term"))
    tf = with_len.groupBy("field", "term", "doc_id").agg(F.count(F.lit(1)).alias("tf"), F.first("length").alias("length"))
    dfreq = tf.groupBy("field", "term").agg(F.count(F.lit(1)).alias("df"))
    return tf.join(dfreq, ["field", "term"]).select(
        "field", "term", "doc_id", F.col("tf").cast("bigint"), F.col("length").cast("bigint"), F.col("df").cast("bigint")
    )
