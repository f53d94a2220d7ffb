"""Merges of batches into the stored tables, as pure functions ``(current, batch, run_ts) -> next``.

Every merge first reduces the batch to one row per key with partial
aggregations (``max_by``/``min_by`` over an explicit batch order), because
"first" and "last" have no meaning in Spark without one.  The reduced batch is
broadcast when it is provably small, so the big current table is streamed
through a broadcast hash join instead of being shuffled; otherwise both sides
shuffle on the key.  New keys get dense ids after the current maximum, in the
order of their first batch row, numbered without a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.text import attribute_part, blank_to_null
from shelfspark.operators.util import BROADCAST_ROW_LIMIT, dense_number
from shelfspark.session import materialize
from shelfspark.tables import FEED_COLUMNS, LINK_COLUMNS, LISTING_COLUMNS, PRODUCT_COLUMNS, conform, ts_literal

LISTING_KEY = ["marketplace_code", "source_item_id"]


def order_struct(order: list[Column]) -> Column:
    """A struct that sorts like ``order`` (NULL timestamps first when so asked)."""
    return F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order)])


def max_id(df: DataFrame, col: str = "id") -> int:
    """Largest id of a table (0 when empty): one scalar, read from per-file statistics where possible."""
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0


def _is_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    return df.limit(limit + 1).count() <= limit


def number_new_keys(new_keys: DataFrame, first_col: str, start: int, name: str = "id") -> DataFrame:
    """Ids ``start, start+1, ...`` in the order of ``first_col`` (a struct holding a total order)."""
    fields = [f.name for f in new_keys.schema[first_col].dataType.fields]
    order = [F.col(f"{first_col}.{f}") for f in fields]
    return dense_number(new_keys, order, start=start, name=name)


def split_matched(current: DataFrame, batch: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame, bool]:
    """(the reduced batch, checkpointed; batch rows whose key is new; batch_is_small).

    The batch is computed once and checkpointed, so its size check, the match
    against ``current`` and the merge itself all read the same rows.
    """
    batch = materialize(batch)
    small = _is_small(batch)
    bkeys = batch.select(*keys)
    side = F.broadcast(bkeys) if small else bkeys
    matched = current.select(*keys).join(side, keys, "left_semi")
    new = batch.join(F.broadcast(matched) if small else matched, keys, "left_anti")
    return batch, new, small


def assign_surrogate_ids(current: DataFrame, rows: DataFrame, order: list[Column],
                         keys: list[str] = LISTING_KEY) -> DataFrame:
    """(keys..., id, is_new): known keys keep their id; new keys count on from max(id) in first-row order."""
    keyed = rows.filter(F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull())
    first = keyed.groupBy(*keys).agg(F.min(order_struct(order)).alias("_first"))
    first, new, _ = split_matched(current, first, keys)
    known = first.join(current.select(*keys, "id"), keys).select(*keys, "id", F.lit(False).alias("is_new"))
    numbered = number_new_keys(new, "_first", max_id(current) + 1)
    return known.unionByName(numbered.select(*keys, "id", F.lit(True).alias("is_new")))


def _writes(feed_col: Column | None, column: str, feeds: dict[str, list[str]]) -> Column:
    if feed_col is None:
        return F.lit(True)
    writers = [f for f, cols in feeds.items() if column in cols]
    return feed_col.isin(writers) if writers else F.lit(False)


def upsert_listings(current: DataFrame, batch: DataFrame, run_ts: str, order: list[Column],
                    columns: list[str] | None = None, feeds: dict[str, list[str]] = FEED_COLUMNS) -> DataFrame:
    """Insert or update listings on (marketplace_code, source_item_id); the last row per key wins.

    ``columns`` names what a single-feed batch writes; otherwise each row's
    ``feed`` says which columns it writes, and each column comes from the last
    row whose feed writes it.  Matched rows keep id and first_seen and get
    ``updated_at = run_ts`` even when nothing changed.  An empty batch leaves
    the table as it is.
    """
    if columns is not None:
        feed_col = None
        written = list(columns)
    else:
        feed_col = F.col("feed")
        written = sorted({c for cols in feeds.values() for c in cols}, key=[n for n, _ in LISTING_COLUMNS].index)
    keyed = batch.filter(F.col("marketplace_code").isNotNull() & F.col("source_item_id").isNotNull())
    ordk = order_struct(order)
    aggs = [F.min(ordk).alias("_first")]
    for c in written:
        w = _writes(feed_col, c, feeds)
        aggs.append(F.max(w.cast("int")).alias(f"_w_{c}"))
        aggs.append(F.max_by(F.struct(F.col(c).alias("v")), F.when(w, ordk))["v"].alias(f"_v_{c}"))
    reduced = keyed.groupBy(*LISTING_KEY).agg(*aggs).withColumn("_hit", F.lit(True))
    run = ts_literal(run_ts)

    reduced, new, small = split_matched(current, reduced, LISTING_KEY)
    side = F.broadcast(reduced) if small else reduced
    merged = current.join(side, LISTING_KEY, "left")
    out = []
    for name, typ in LISTING_COLUMNS:
        if name in written:
            out.append(F.when(F.col(f"_w_{name}") == 1, F.col(f"_v_{name}")).otherwise(F.col(name)).cast(typ).alias(name))
        elif name == "updated_at":
            out.append(F.when(F.col("_hit"), run).otherwise(F.col(name)).cast(typ).alias(name))
        else:
            out.append(F.col(name).cast(typ).alias(name))
    updated = merged.select(*out)

    numbered = number_new_keys(new, "_first", max_id(current) + 1)
    inserted = []
    for name, typ in LISTING_COLUMNS:
        if name in LISTING_KEY or name == "id":
            inserted.append(F.col(name).cast(typ).alias(name))
        elif name in written:
            inserted.append(F.when(F.col(f"_w_{name}") == 1, F.col(f"_v_{name}")).cast(typ).alias(name))
        elif name in ("first_seen", "updated_at"):
            inserted.append(run.cast(typ).alias(name))
        else:
            inserted.append(F.lit(None).cast(typ).alias(name))
    return updated.unionByName(numbered.select(*inserted))


PRODUCT_ATTRS = ["brand", "title", "category", "size_norm", "color_norm", "image_url", "min_price_cents", "currency"]


def upsert_products(current: DataFrame, batch: DataFrame, run_ts: str, order: list[Column]) -> DataFrame:
    """Merge golden records by hash_key: the last row wins and overwrites all eight attributes.

    Matched products keep id, first_seen and last_seen; new keys get ids in
    first-row order and ``first_seen = last_seen = run_ts``.
    """
    ordk = order_struct(order)
    reduced = batch.groupBy("hash_key").agg(
        F.max_by(F.struct(*PRODUCT_ATTRS), ordk).alias("_last"), F.min(ordk).alias("_first")
    ).withColumn("_hit", F.lit(True))
    run = ts_literal(run_ts)
    reduced, new, small = split_matched(current, reduced, ["hash_key"])
    side = F.broadcast(reduced) if small else reduced
    merged = current.join(side, "hash_key", "left")
    out = []
    for name, typ in PRODUCT_COLUMNS:
        if name in PRODUCT_ATTRS:
            out.append(F.when(F.col("_hit"), F.col(f"_last.{name}")).otherwise(F.col(name)).cast(typ).alias(name))
        else:
            out.append(F.col(name).cast(typ).alias(name))
    numbered = number_new_keys(new, "_first", max_id(current) + 1)
    inserted = []
    for name, typ in PRODUCT_COLUMNS:
        if name in PRODUCT_ATTRS:
            inserted.append(F.col(f"_last.{name}").cast(typ).alias(name))
        elif name in ("first_seen", "last_seen"):
            inserted.append(run.cast(typ).alias(name))
        else:
            inserted.append(F.col(name).cast(typ).alias(name))
    return merged.select(*out).unionByName(numbered.select(*inserted))


FIRST_NON_NULL = ["image_url", "brand", "title", "category", "currency"]


def accumulate_products(current: DataFrame, batch: DataFrame, run_ts: str, order: list[Column]) -> DataFrame:
    """Fold rows into products by hash_key, every row counting, not only the last.

    Lowest non-NULL price ever seen; image, brand, title, category and currency
    keep the current value, else take the first non-NULL in batch order; size
    and color are set once, when the product is created (trimmed, lower-cased,
    NULL if empty).  Every touched product gets ``last_seen = run_ts``.
    """
    ordk = order_struct(order)
    aggs = [F.min("price_cents").alias("_minp"), F.min(ordk).alias("_first"),
            F.min_by(F.struct("size", "color"), ordk).alias("_sc")]
    for c in FIRST_NON_NULL:
        aggs.append(F.min_by(F.col(c), F.when(F.col(c).isNotNull(), ordk)).alias(f"_f_{c}"))
    reduced = batch.groupBy("hash_key").agg(*aggs).withColumn("_hit", F.lit(True))
    run = ts_literal(run_ts)
    reduced, new, small = split_matched(current, reduced, ["hash_key"])
    side = F.broadcast(reduced) if small else reduced
    merged = current.join(side, "hash_key", "left")
    out = []
    for name, typ in PRODUCT_COLUMNS:
        if name == "min_price_cents":
            e = F.when(F.col("_hit"), F.least(F.col(name).cast("bigint"), F.col("_minp").cast("bigint"))).otherwise(F.col(name))
        elif name in FIRST_NON_NULL:
            e = F.when(F.col("_hit"), F.coalesce(F.col(name), F.col(f"_f_{name}"))).otherwise(F.col(name))
        elif name == "last_seen":
            e = F.when(F.col("_hit"), run).otherwise(F.col(name))
        else:
            e = F.col(name)
        out.append(e.cast(typ).alias(name))
    numbered = number_new_keys(new, "_first", max_id(current) + 1)
    inserted = []
    for name, typ in PRODUCT_COLUMNS:
        if name == "min_price_cents":
            e = F.col("_minp")
        elif name in FIRST_NON_NULL:
            e = F.col(f"_f_{name}")
        elif name == "size_norm":
            e = blank_to_null(attribute_part(F.col("_sc.size")))
        elif name == "color_norm":
            e = blank_to_null(attribute_part(F.col("_sc.color")))
        elif name in ("first_seen", "last_seen"):
            e = run
        else:
            e = F.col(name)
        inserted.append(e.cast(typ).alias(name))
    return merged.select(*out).unionByName(numbered.select(*inserted))


LINK_KEY = ["canonical_id", "source_id"]


def upsert_links(current: DataFrame, batch: DataFrame, run_ts: str, order: list[Column] | None = None,
                 reactivate: bool = False) -> DataFrame:
    """Refresh price and URL on (canonical_id, source_id); insert new links.

    Matched links keep id, is_primary, active and created_at (``reactivate``
    sets active); new links get ids in (canonical_id, source_id) order, the
    batch's ``is_primary`` (false if absent), active true and ``created_at = run_ts``.
    NULL keys never match, so such batch rows are always inserted.
    """
    ordk = order_struct(order or [F.lit(0)])
    if "is_primary" not in batch.columns:
        batch = batch.withColumn("is_primary", F.lit(False))
    keyed = batch.filter(F.col("canonical_id").isNotNull() & F.col("source_id").isNotNull())
    loose = batch.filter(F.col("canonical_id").isNull() | F.col("source_id").isNull())
    reduced = keyed.groupBy(*LINK_KEY).agg(
        F.max_by(F.struct("price_cents", "seller_url"), ordk).alias("_last"),
        F.min_by(F.col("is_primary"), ordk).alias("_primary"),
        F.min(ordk).alias("_seq"),
    ).withColumn("_hit", F.lit(True))
    run = ts_literal(run_ts)
    reduced, new, small = split_matched(current, reduced, LINK_KEY)
    side = F.broadcast(reduced) if small else reduced
    merged = current.join(side, LINK_KEY, "left")
    out = []
    for name, typ in LINK_COLUMNS:
        if name in ("price_cents", "seller_url"):
            e = F.when(F.col("_hit"), F.col(f"_last.{name}")).otherwise(F.col(name))
        elif name == "active" and reactivate:
            e = F.when(F.col("_hit"), F.lit(True)).otherwise(F.col(name))
        else:
            e = F.col(name)
        out.append(e.cast(typ).alias(name))
    fresh = new.select(*LINK_KEY, F.col("_last.price_cents").alias("price_cents"),
                       F.col("_last.seller_url").alias("seller_url"), F.col("_primary").alias("is_primary"),
                       "_seq").unionByName(
        loose.select(*LINK_KEY, "price_cents", "seller_url", "is_primary", ordk.alias("_seq")))
    # Links with both keys are numbered first, by these; the others follow in batch order.
    full = F.col("canonical_id").isNotNull() & F.col("source_id").isNotNull()
    fresh = fresh.withColumn("_first", F.struct(
        (~full).alias("a"), F.when(full, F.col("canonical_id")).alias("b"), F.when(full, F.col("source_id")).alias("c"),
        F.col("_seq").alias("d"), F.xxhash64("price_cents", "seller_url").alias("e")))
    numbered = number_new_keys(fresh, "_first", max_id(current) + 1)
    inserted = numbered.select(
        "id", *LINK_KEY, F.coalesce("is_primary", F.lit(False)).alias("is_primary"), "price_cents", "seller_url",
        F.lit(True).alias("active"), run.alias("created_at"))
    return merged.select(*out).unionByName(conform(inserted, LINK_COLUMNS))


def retire_links(links: DataFrame, listings: DataFrame, cutoff: str) -> DataFrame:
    """Switch off links whose listing is gone or was last updated before ``cutoff``.

    Links without a listing id, and links that are off already, stay as they are.
    """
    fresh = listings.where(F.col("updated_at") >= ts_literal(cutoff)).select(F.col("id").alias("source_id"), F.lit(True).alias("_fresh"))
    live = F.col("source_id").isNull() | F.col("_fresh").isNotNull()
    return conform(links.join(fresh, "source_id", "left").withColumn("active", F.col("active") & live), LINK_COLUMNS)


def price_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Listings in both tables whose price differs, with price and currency in each; NULL equals only NULL."""
    old = before.select("id", F.col("price_cents").alias("price_before"), F.col("currency").alias("currency_before"))
    both = after.join(old, "id").where(~F.col("price_cents").eqNullSafe(F.col("price_before")))
    return both.select("id", *LISTING_KEY, "price_before", "currency_before", F.col("price_cents").alias("price_after"),
                       F.col("currency").alias("currency_after"))


def cascade_link_deletes(links: DataFrame, products: DataFrame, listings: DataFrame) -> DataFrame:
    """Links whose non-NULL product or listing reference still exists; NULL references stay."""
    has_product = links.join(products.select(F.col("id").alias("canonical_id")), "canonical_id", "left_semi")
    ok_product = links.filter(F.col("canonical_id").isNull()).unionByName(has_product)
    has_listing = ok_product.join(listings.select(F.col("id").alias("source_id")), "source_id", "left_semi")
    return ok_product.filter(F.col("source_id").isNull()).unionByName(has_listing).select(*[c for c, _ in LINK_COLUMNS])
