"""Row checks of the stored listing rules, and conforming older tables to the current schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.tables import LISTING_COLUMNS, ts_literal

INT32_MAX = 2147483647

# Reasons a row breaks a stored-table rule, in report order.
REASONS = [
    "missing_marketplace_code",
    "missing_source_item_id",
    "missing_title",
    "missing_seller_url",
    "negative_price",
    "price_out_of_range",
    "bad_currency",
]


def rejection_reasons() -> Column:
    """Array of broken rules, empty when the row is acceptable.  NULL price and currency pass."""
    checks = [
        F.col("marketplace_code").isNull(),
        F.col("source_item_id").isNull(),
        F.col("title").isNull(),
        F.col("seller_url").isNull(),
        F.col("price_cents") < 0,
        F.col("price_cents") > INT32_MAX,
        F.col("currency").isNotNull() & (F.length("currency") != 3),
    ]
    tagged = [F.when(c, F.lit(r)) for c, r in zip(checks, REASONS)]
    return F.array_compact(F.array(*tagged))


def validate_listings(rows: DataFrame) -> DataFrame:
    """Add ``reasons`` (array, never NULL) and ``accepted`` (no reasons) to every row."""
    return rows.withColumn("reasons", rejection_reasons()).withColumn("accepted", F.size("reasons") == 0)


def split_valid(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows without the check columns, rejected rows with their reasons)."""
    checked = validate_listings(rows)
    accepted = checked.filter("accepted").drop("reasons", "accepted")
    rejected = checked.filter(~F.col("accepted")).drop("accepted")
    return accepted, rejected


# Defaults of listing columns an older table may lack.
LISTING_DEFAULTS = {"currency": "USD"}
LISTING_TIME_DEFAULTS = ("first_seen", "updated_at")


def conform_schema(
    df: DataFrame,
    run_ts: str,
    columns: list[tuple[str, str]] = LISTING_COLUMNS,
    defaults: dict[str, str] = LISTING_DEFAULTS,
    time_defaults: tuple[str, ...] = LISTING_TIME_DEFAULTS,
) -> DataFrame:
    """Bring a table to ``columns``: present columns keep every value, absent ones get their default."""
    present = set(df.columns)
    out = []
    for name, typ in columns:
        if name in present:
            out.append(F.col(name).cast(typ).alias(name))
        elif name in defaults:
            out.append(F.lit(defaults[name]).cast(typ).alias(name))
        elif name in time_defaults:
            out.append(ts_literal(run_ts).cast(typ).alias(name))
        else:
            out.append(F.lit(None).cast(typ).alias(name))
    return df.select(*out)
