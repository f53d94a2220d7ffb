"""Reads of the stored listings table that entity resolution and indexing start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.tables import ts_literal

RESOLUTION_COLUMNS = [
    "id", "marketplace_code", "source_item_id", "title", "brand", "condition", "price_cents",
    "currency", "image_url", "seller_url", "size", "color", "category",
]


def scan_priced_listings(listings: DataFrame) -> DataFrame:
    """Listings with ``price_cents > 0`` in the thirteen columns entity resolution uses.

    The predicate reaches the Parquet scan, so unpriced row groups are skipped.
    """
    return listings.filter(F.col("price_cents") > 0).select(*RESOLUTION_COLUMNS)


def changed_after(since: str | None, after_id: int | None):
    """Keyset predicate: strictly after ``since``, or equal to it with a larger id."""
    if since is None:
        return F.lit(True)
    t = ts_literal(since)
    cond = F.col("updated_at") > t
    if after_id is not None:
        cond = cond | ((F.col("updated_at") == t) & (F.col("id") > F.lit(after_id)))
    return cond


def scan_changed_listings(
    listings: DataFrame, since: str | None, after_id: int | None = None, limit: int | None = 1000
) -> DataFrame:
    """One keyset page of changed listings in ``(updated_at, id)`` order, ranked 1..n.

    With a limit Spark plans a top-k (TakeOrderedAndProject), so only ``limit``
    rows per partition travel to the final sort.
    """
    rows = listings.filter(changed_after(since, after_id)).drop("raw")
    ordered = rows.orderBy("updated_at", "id")
    if limit is not None:
        ordered = ordered.limit(limit)
    w = Window.orderBy("updated_at", "id")
    cols = [c for c in rows.columns if c not in ("id", "updated_at")]
    return ordered.select(F.row_number().over(w).cast("int").alias("rank"), "id", "updated_at", *cols)
