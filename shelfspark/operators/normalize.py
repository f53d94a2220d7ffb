"""Map every feed to the listing columns, filter complete rows and union the feeds.

Each normalizer is one projection over parsed JSON (VARIANT) or CSV cells.
"a, else b" treats NULL and empty text as missing.  Operators keep the
columns that identify and order a source row (run, page, request, position,
file, line, batch), because later merges need "first" and "last".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.text import (
    blank_to_null,
    decimal_text_to_cents,
    first_present,
    integer_of,
    text_of,
    with_json_fields,
)
from shelfspark.operators.util import small_side

LISTING_FIELDS = [
    "marketplace_code", "source_item_id", "title", "brand", "condition",
    "price_cents", "currency", "image_url", "seller_url",
]


# JSON paths an eBay item summary is read from.
EBAY_PATHS = {
    "item_id_1": "$.itemId", "item_id_2": "$.legacyItemId", "item_id_3": "$.item_id", "title": "$.title",
    "brand": "$.brand", "aspects": "$.localizedAspects", "condition": "$.condition", "price": "$.price.value",
    "currency": "$.price.currency", "image_1": "$.image.imageUrl", "image_2": "$.thumbnailImages[0].imageUrl",
    "url_1": "$.itemWebUrl", "url_2": "$.itemUrl",
}


def _ebay_brand() -> Column:
    """A string ``brand`` wins ('' gives NULL); otherwise the first non-empty brand aspect."""
    direct_is_text = F.schema_of_variant(F.col("_j_brand")) == "STRING"
    aspects = F.try_variant_get(F.col("_j_aspects"), "$", "array<variant>")
    named = F.transform(
        aspects,
        lambda a: F.struct(
            F.try_variant_get(a, "$.name", "string").alias("name"),
            F.try_variant_get(a, "$.values", "array<variant>").alias("values"),
        ),
    )
    brand_aspects = F.filter(named, lambda a: (F.lower(a["name"]) == "brand") & (F.size(a["values"]) > 0))
    from_aspects = text_of(F.try_element_at(F.try_element_at(brand_aspects, F.lit(1))["values"], F.lit(1)))
    return blank_to_null(F.when(direct_is_text, F.col("_j_brand").cast("string")).otherwise(from_aspects))


def _text(name: str) -> Column:
    return text_of(F.col(f"_j_{name}"))


def normalize_ebay(items: DataFrame) -> DataFrame:
    """eBay item summaries (``item`` JSON text) to the nine listing columns.

    Keeps run_id, mode, request_no, fetched_at and position.  Prices are plain
    decimal text times 100, rounded half to even; values are not trimmed.
    """
    parsed = with_json_fields(items, "item", EBAY_PATHS)
    return parsed.select(
        "run_id", "mode", "request_no", "fetched_at", "position",
        F.lit("ebay").alias("marketplace_code"),
        first_present(_text("item_id_1"), _text("item_id_2"), _text("item_id_3")).alias("source_item_id"),
        F.coalesce(blank_to_null(_text("title")), F.lit("")).alias("title"),
        _ebay_brand().alias("brand"),
        _text("condition").alias("condition"),
        decimal_text_to_cents(_text("price")).alias("price_cents"),
        _text("currency").alias("currency"),
        first_present(_text("image_1"), _text("image_2")).alias("image_url"),
        first_present(_text("url_1"), _text("url_2")).alias("seller_url"),
    )


# JSON paths a Reverb listing is read from.
REVERB_PATHS = {
    "id": "$.id", "title": "$.title", "make": "$.make", "condition": "$.condition.display_name",
    "price": "$.price.amount", "currency": "$.price.currency", "image_1": "$.photos[0]._links.full.href",
    "image_2": "$.photos[0]._links.large_crop.href", "image_3": "$._links.photo.href", "url": "$._links.web.href",
}


def normalize_reverb(listings: DataFrame) -> DataFrame:
    """Reverb listings (``listing`` JSON text) to the nine listing columns.

    A missing or null id stays NULL (it never becomes the text ``None``).
    """
    parsed = with_json_fields(listings, "listing", REVERB_PATHS)
    # Integers beyond 64 bits are read as decimals without places.
    large = F.when(F.schema_of_variant("_j_id").rlike(r"^DECIMAL\([0-9]+,0\)$"), F.col("_j_id").cast("decimal(38,0)"))
    id_text = F.coalesce(_text("id"), integer_of(F.col("_j_id")).cast("string"), large.cast("string"))
    extra = [c for c in ("fetched_at",) if c in listings.columns]
    return parsed.select(
        "run_id", "page", "position", *extra,
        F.lit("reverb").alias("marketplace_code"),
        id_text.alias("source_item_id"),
        F.coalesce(blank_to_null(_text("title")), F.lit("")).alias("title"),
        _text("make").alias("brand"),
        _text("condition").alias("condition"),
        decimal_text_to_cents(_text("price")).alias("price_cents"),
        _text("currency").alias("currency"),
        first_present(_text("image_1"), _text("image_2"), _text("image_3")).alias("image_url"),
        _text("url").alias("seller_url"),
    )


def integer_text(c: Column) -> Column:
    """Text read as an integer with no trimming; anything else gives NULL."""
    return F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast("bigint"))


def category_names(categories: DataFrame) -> DataFrame:
    """Category dimension: one name per id, the row with the greatest line_no winning."""
    return categories.groupBy(F.col("id").cast("bigint").alias("_cat_id")).agg(
        F.max_by("category_name", "line_no").alias("category_name")
    )


def join_category_names(rows: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``category_name`` by integer ``category_id``; unknown or non-integer ids give NULL."""
    dim = small_side(category_names(categories))
    keyed = rows.withColumn("_cat_id", integer_text(F.col("category_id")))
    return keyed.join(dim, "_cat_id", "left").drop("_cat_id")


def filter_categories(rows: DataFrame, ids: tuple[int, ...] = (110, 116)) -> DataFrame:
    """ASIN catalog rows whose integer ``category_id`` is one of ``ids``."""
    return rows.filter(integer_text(F.col("category_id")).isin(list(ids)))


def normalize_amazon_asin(rows: DataFrame, categories: DataFrame, legacy_prices: bool = False) -> DataFrame:
    """ASIN catalog rows to listings with category names.

    Prices are true minor units (half-even) in USD; ``legacy_prices`` gives
    whole units truncated and ``$`` as currency instead.
    """
    named = join_category_names(rows, categories)
    if legacy_prices:
        price = F.when(F.col("price").rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z"), F.col("price").try_cast("double"))
        cents = price.try_cast("bigint")
        currency = F.lit("$")
    else:
        cents = decimal_text_to_cents(F.col("price"))
        currency = F.lit("USD")
    return named.select(
        "file_name", "line_no",
        F.lit("amazon").alias("marketplace_code"),
        F.col("asin").alias("source_item_id"),
        F.col("title"),
        F.lit(None).cast("string").alias("brand"),
        F.col("category_name").alias("category"),
        cents.alias("price_cents"),
        currency.alias("currency"),
        F.col("img_url").alias("image_url"),
        F.col("product_url").alias("seller_url"),
    )


# Display-price symbols and the ISO codes they stand for.
CURRENCY_SYMBOLS = {"₹": "INR", "$": "USD", "£": "GBP", "€": "EUR"}


def normalize_amazon_named(rows: DataFrame, legacy_prices: bool = False) -> DataFrame:
    """Name-keyed catalog rows to listings, splitting display prices into code and minor units."""
    price = F.col("actual_price")
    symbol = F.regexp_extract(price, r"^(\D*)", 1)
    rest = F.substring(price, F.length(symbol) + 1, 1 << 30)
    if legacy_prices:
        currency = blank_to_null(symbol)
        cents = F.regexp_extract(price, r"(\d+)", 1).try_cast("bigint")
    else:
        mapping = F.create_map(*[F.lit(x) for kv in CURRENCY_SYMBOLS.items() for x in kv])
        currency = F.try_element_at(mapping, symbol)
        amount = F.regexp_replace(F.regexp_extract(rest, r"^([0-9][0-9,]*(\.[0-9]+)?)", 1), ",", "")
        cents = F.bround(F.when(F.length(amount) > 0, amount.try_cast("double")) * F.lit(100.0), 0).try_cast("bigint")
    return rows.select(
        "file_name", "line_no",
        F.lit("amazon").alias("marketplace_code"),
        F.col("name").alias("source_item_id"),
        F.col("name").alias("title"),
        F.col("main_category").alias("category"),
        F.col("sub_category"),
        cents.alias("price_cents"),
        currency.alias("currency"),
        F.col("image").alias("image_url"),
        F.col("link").alias("seller_url"),
    )


def is_complete() -> Column:
    """Source id, title and seller URL all non-NULL and non-empty."""
    ok = F.lit(True)
    for c in ("source_item_id", "title", "seller_url"):
        ok = ok & F.col(c).isNotNull() & (F.length(c) > 0)
    return ok


def filter_complete_listings(rows: DataFrame) -> DataFrame:
    return rows.filter(is_complete())


def select_feed_with_fallback(ebay_rows: DataFrame) -> DataFrame:
    """Per run, the complete category-mode rows if any exist, else the complete keyword rows.

    The per-run flag is a partial aggregation (skew-safe), joined back by run.
    Callers pass staged (checkpointed) rows, so both reads are cheap.
    """
    complete = ebay_rows.filter(is_complete())
    flags = complete.groupBy("run_id").agg(F.max((F.col("mode") == "category").cast("int")).alias("_has_cat"))
    joined = complete.join(small_side(flags), "run_id")
    wanted = F.when(F.col("_has_cat") == 1, F.lit("category")).otherwise(F.lit("keyword"))
    return joined.filter(F.col("mode") == wanted).drop("_has_cat")


UNION_COLUMNS = [
    ("feed", "string"), ("item_ref", "string"), ("seq_ts", "timestamp"),
    ("marketplace_code", "string"), ("source_item_id", "string"), ("title", "string"),
    ("brand", "string"), ("condition", "string"), ("price_cents", "bigint"), ("currency", "string"),
    ("image_url", "string"), ("seller_url", "string"), ("size", "string"), ("color", "string"),
    ("category", "string"), ("raw", "string"),
]


def _tag(df: DataFrame, feed: str, ref: list[str], seq: str | None) -> DataFrame:
    tagged = df.withColumn("feed", F.lit(feed)).withColumn(
        "item_ref", F.concat_ws("/", *[F.col(c).cast("string") for c in ref])
    ).withColumn("seq_ts", F.col(seq) if seq else F.lit(None).cast("timestamp"))
    cols = []
    for name, typ in UNION_COLUMNS:
        cols.append((F.col(name) if name in tagged.columns else F.lit(None)).cast(typ).alias(name))
    return tagged.select(*cols)


def union_marketplaces(
    ebay: DataFrame | None = None,
    reverb: DataFrame | None = None,
    amazon_asin: DataFrame | None = None,
    amazon_named: DataFrame | None = None,
    json_items: DataFrame | None = None,
) -> DataFrame:
    """Bag union of normalized feeds, tagged by feed, with absent columns NULL.

    ``item_ref`` names the source row; ``seq_ts`` is the landing time (NULL for
    catalog files).  Merges order the batch by (seq_ts NULLS FIRST, feed, item_ref).
    """
    parts = []
    if ebay is not None:
        parts.append(_tag(ebay, "ebay", ["run_id", "request_no", "position"], "fetched_at"))
    if reverb is not None:
        parts.append(_tag(reverb, "reverb", ["run_id", "page", "position"],
                          "fetched_at" if "fetched_at" in reverb.columns else None))
    if amazon_asin is not None:
        parts.append(_tag(amazon_asin, "amazon_asin", ["file_name", "line_no"], None))
    if amazon_named is not None:
        parts.append(_tag(amazon_named, "amazon_named", ["file_name", "line_no"], None))
    if json_items is not None:
        parts.append(_tag(json_items, "json", ["batch_id", "position"], "received_at"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def batch_order() -> list[Column]:
    """The order merges read a unioned batch in: seq_ts (NULL first), feed, item_ref."""
    return [F.col("seq_ts").isNotNull(), F.col("seq_ts"), F.col("feed"), F.col("item_ref")]


def landing_order() -> list[Column]:
    """The order of :func:`batch_order`, with the numbers that end ``item_ref`` compared as numbers."""
    parts = F.split("item_ref", "/")
    named = F.greatest(F.size(parts) - F.when(F.col("feed").isin("ebay", "reverb"), 2).otherwise(1), F.lit(0))
    number = lambda n: F.get(parts, named + n).try_cast("bigint")
    return [*batch_order()[:3], F.array_join(F.slice(parts, F.lit(1), named), "/"), number(0), number(1)]
