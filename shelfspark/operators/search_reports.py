"""Reports on logged searches: which find no products, and what appeared since they were asked."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.operators import search as Q
from shelfspark.operators.util import small_side
from shelfspark.session import materialize


def _some_condition():
    return F.coalesce("color", "brand", "category", F.col("price_min").cast("string"), F.col("price_max").cast("string")).isNotNull()


# Price ranges are made of blocks of 1, 4, 16 and so on up to 4^16 prices.
_BLOCK_LEVELS = 16
_LOWEST_PRICE, _HIGHEST_PRICE = -(1 << 31), (1 << 31) - 1


def _price_blocks(conditions: DataFrame) -> DataFrame:
    """Add ``level`` and ``block``: the fewest blocks that together are the price range of each row; 17 and 0 for any price."""
    free = F.col("price_min").isNull() & F.col("price_max").isNull()
    bound = lambda c, other: F.greatest(F.lit(_LOWEST_PRICE), F.least(F.lit(_HIGHEST_PRICE + 1), F.coalesce(c, F.lit(other)))) - _LOWEST_PRICE
    ranges = conditions.where(~free).withColumn("_from", bound("price_min", _LOWEST_PRICE)).withColumn(
        "_to", F.when(F.col("price_max") < _LOWEST_PRICE, 0).otherwise(
            F.least(F.lit(_HIGHEST_PRICE), F.coalesce("price_max", F.lit(_HIGHEST_PRICE))) - _LOWEST_PRICE + 1))
    levels = ranges.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(_BLOCK_LEVELS))))
    # Whole blocks inside the range, without those that lie in a whole block of the next level.
    first = "((_from + shiftleft(1L, {0}) - 1) >> ({0}))"
    whole = levels.selectExpr(
        "*", first.format("2 * level") + " as a", "_to >> (2 * level) as b",
        "4 * " + first.format("2 * level + 2") + " as c", "4 * (_to >> (2 * level + 2)) as d")
    run = lambda start, end: F.when(start < end, F.sequence(start, end - 1)).otherwise(F.array().cast("array<bigint>"))
    a, b, c, d = map(F.col, "abcd")
    blocks = F.when(c < d, F.concat(run(a, c), run(d, b))).otherwise(run(a, b))
    any_price = conditions.where(free).select("*", F.lit(_BLOCK_LEVELS + 1).alias("level"), F.lit(0).cast("long").alias("block"))
    return whole.select(*conditions.columns, "level", F.explode(blocks).alias("block")).unionByName(any_price)


def _blocks_around(price: str) -> list:
    """The block of each level that a price lies in; NULL for no price."""
    shifted = F.col(price) - _LOWEST_PRICE
    return [F.when(F.col(price).isNotNull(), F.struct(F.lit(i).alias("level"), F.shiftright(shifted, 2 * i).alias("block")))
            for i in range(_BLOCK_LEVELS + 1)]


# What searches ask for in each field of an item: the item's column and the possible values.
_FIELDS = {"color": ("f_color", Q.COLOR_TRIGGERS), "brand": ("f_brand", Q.BRAND_TRIGGERS), "category": ("category", [Q.BAG_CATEGORY])}


def _choices(rows: DataFrame) -> DataFrame:
    """Repeat rows for every choice of one value or none ('') from each of the arrays ``color``, ``brand`` and ``category``."""
    for name in _FIELDS:
        rows = rows.withColumn(name, F.explode(F.concat(F.array(F.lit("")), name)))
    return rows


def _choice_key(kind: str):
    return F.xxhash64(F.lit(kind), *_FIELDS).alias("_k")


def _price_points(offers: DataFrame) -> DataFrame:
    """Prices of products as points to count: ``_k``, ``price``, ``after`` and their number ``n``.

    A price follows the product's next lower one, ``after``.  So a product has exactly one
    price within a range that follows a price below it, if it has any there.  Keys of kind
    ``item`` are of items that have all the chosen values, those of kind ``product`` of
    products that have each of them in some item, and ``ends`` holds the highest price of
    such products after their lowest.  A NULL price stands for the product itself.
    """
    none = F.lit(_LOWEST_PRICE - 1).cast("long")
    asked = [F.array_compact(F.array(F.when(F.col(c).isin(words), F.col(c)))).alias(name) for name, (c, words) in _FIELDS.items()]
    items = materialize(offers.select("canonical_key", "price", *asked).distinct())

    def points(rows, owner):
        lower = Window.partitionBy(*owner).orderBy("price")
        priced = rows.where("price is not null").select(*owner, "price").distinct().withColumn("after", F.coalesce(F.lag("price").over(lower), none))
        return priced.unionByName(rows.select(*owner).distinct().select(*owner, F.lit(None).cast("long").alias("price"), none.alias("after")))

    of_items = points(_choices(items).select("canonical_key", "price", _choice_key("item")), ["canonical_key", "_k"])
    values = items.groupBy("canonical_key").agg(
        *[F.sort_array(F.array_distinct(F.flatten(F.collect_set(c)))).alias(c) for c in _FIELDS], F.min("price").alias("low"), F.max("price").alias("high"))
    values = materialize(values)
    count = lambda rows, *by: rows.groupBy(*by, "price", "after").agg(F.count("*").alias("n"))
    of_products = count(points(items, ["canonical_key"]).join(values, "canonical_key"), *_FIELDS)
    ends = count(values.where("low is not null").select(*_FIELDS, F.col("high").alias("price"), F.col("low").alias("after")), *_FIELDS)
    keyed = lambda rows, kind: _choices(rows).select(_choice_key(kind), "price", "after", "n")
    return count(of_items, "_k").unionByName(keyed(of_products, "product")).unionByName(keyed(ends, "ends"))


def _count_points(points: DataFrame, ranges: DataFrame) -> DataFrame:
    """Per ``request`` of ``ranges``, the number ``n`` of points of its ``_k`` in its price range whose ``after`` is less than ``below``.

    Ranges are put together from blocks of prices, and sums run upwards over ``after``, so
    ranges and points are never paired.
    """
    group = F.xxhash64("_k", "level", "block").alias("group")
    wanted = materialize(_price_blocks(ranges).select("request", F.col("below").alias("at"), group, F.lit(0).cast("long").alias("n")))
    any_price = F.when(F.col("price").isNull(), F.struct(F.lit(_BLOCK_LEVELS + 1).alias("level"), F.lit(0).cast("long").alias("block")))
    spread = points.select("_k", "after", "n", F.inline(F.array_compact(F.array(*_blocks_around("price"), any_price))))
    found = spread.select(group, F.col("after").alias("at"), "n").join(
        small_side(wanted.select("group").distinct(), Q.SENT_ENTRIES), "group", "left_semi").groupBy("group", "at").agg(F.sum("n").alias("n"))
    events = wanted.unionByName(found.withColumn("request", F.lit(None).cast("long")))
    events = materialize(events.withColumn("part", F.shiftright("at", 12)))
    # A point at the bound itself is not below it.
    within = Window.partitionBy("group", "part").orderBy("at", F.col("request").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    near = events.select("group", "part", "request", F.sum("n").over(within).alias("n")).where("request is not null")
    parts = events.groupBy("group", "part").agg(F.sum("n").alias("n")).select("group", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("more"))
    return near.join(parts, ["group", "part"]).groupBy("request").agg(F.sum(F.col("n") + F.col("more")).alias("n"))


def _requests(sets: DataFrame) -> DataFrame:
    """The counts of points that make up both figures of each set of conditions, with the ``sign`` they are added with.

    Products that meet any condition are those with a chosen value and those with a fitting
    price but no chosen value; both follow from products that have several values at once.
    """
    lowest, highest, none = F.lit(_LOWEST_PRICE).cast("long"), F.lit(_HIGHEST_PRICE).cast("long"), F.lit(None).cast("long")
    most, least, low, high = F.col("cheap")["high"], F.col("luxury")["low"], F.col("range")["low"], F.col("range")["high"]
    cheap, luxury, ranged = most.isNotNull(), least.isNotNull(), low.isNotNull() | high.isNotNull()

    def request(sign, kind, start, end, below=None):
        below = F.greatest(lowest, F.coalesce(start, lowest)) if below is None else below
        return F.struct(F.lit(sign).alias("sign"), _choice_key(kind), start.alias("price_min"), end.alias("price_max"), below.alias("below"))

    every = sets.select("set", F.lit("match_all").alias("figure"), F.lit(1).alias("odd"), *[F.coalesce(c, F.lit("")).alias(c) for c in _FIELDS],
                        F.col("price_min"), F.col("price_max")).select("set", "figure", "odd", request(1, "item", F.col("price_min"), F.col("price_max")).alias("x"))
    chosen = _choices(sets.select("set", "cheap", "luxury", "range", *[F.array_compact(F.array(c)).alias(c) for c in _FIELDS]))
    n_values = sum((F.col(c) != "").cast("int") for c in _FIELDS)
    # Rules that fire together use the same number, or defaults that overlap: a range joins up with the prices of either other rule.
    start = F.when(cheap, lowest).when(luxury & ranged, F.least(least, low)).when(luxury, least).otherwise(F.coalesce(low, lowest))
    end = F.when(luxury, highest).when(cheap & ranged, F.when(high.isNotNull(), F.greatest(most, high)).otherwise(highest)).when(
        cheap, most).otherwise(F.coalesce(high, highest))
    apart = cheap & luxury & ~ranged
    some = F.array_compact(F.array(
        F.when(n_values > 0, request(-1, "product", none, none)),
        F.when((cheap | luxury | ranged) & ~apart, request(1, "product", start, end)),
        F.when(apart, request(1, "product", lowest, most)),
        F.when(apart, request(1, "product", least, highest)),
        F.when(apart, request(-1, "ends", least, highest, most + 1))))
    any_of = chosen.select("set", F.lit("match_any").alias("figure"), F.when(n_values % 2 == 0, 1).otherwise(-1).alias("odd"), F.explode(some).alias("x"))
    rows = every.unionByName(any_of).select("set", "figure", "odd", "x.*")
    key = F.xxhash64(F.to_json(F.struct("_k", "price_min", "price_max", "below")))
    return rows.withColumn("sign", F.col("sign") * F.col("odd")).drop("odd").withColumn("request", key)


def search_gaps(queries: DataFrame, docs: DataFrame) -> DataFrame:
    """Per distinct lower-cased search: how often and when last it was asked, and how many products match it.

    ``match_all`` counts products with one item that meets every condition, ``match_any``
    those with an item that meets at least one; a search without conditions matches all
    products.  ``priced`` is the number of products with a priced item.  Searches with the
    same conditions are counted once, and never paired with products.
    """
    text = F.lower("query")
    texts = queries.groupBy(text.alias("query_text")).agg(F.count("*").alias("asked"), F.max("asked_at").alias("last_asked"))
    texts = texts.withColumn("query_id", F.xxhash64("query_text"))
    texts = materialize(texts)
    rules = {name: F.struct(low.alias("low"), high.alias("high")) for name, (low, high) in Q.price_rules(F.lower("query_text")).items()}
    intents = Q.tag_query_intents(texts.select("query_id", F.col("query_text").alias("query")))
    conditions = [*Q.INTENT_FIELDS, *rules]
    texts = materialize(texts.join(intents, "query_id").withColumns(rules).withColumn("set", F.xxhash64(F.to_json(F.struct(*conditions)))))

    offers = materialize(Q.document_offers(docs))
    requests = materialize(_requests(texts.where(_some_condition()).select("set", *conditions).dropDuplicates(["set"])))
    found = _count_points(_price_points(offers), requests.select("request", "_k", "price_min", "price_max", "below").distinct())
    figure = lambda name: F.sum(F.when(F.col("figure") == name, F.col("sign") * F.col("n"))).alias(name)
    sizes = requests.join(found, "request").groupBy("set").agg(figure("match_all"), figure("match_any"))

    total = docs.select("canonical_key").distinct().count()
    priced = offers.where("price is not null").select("canonical_key").distinct().count()
    count = lambda c: F.when(~_some_condition(), F.lit(total)).otherwise(F.coalesce(c, F.lit(0))).cast("long").alias(c)
    return texts.join(sizes, "set", "left").select(
        "query_text", "asked", "last_asked", count("match_all"), count("match_any"), F.lit(priced).cast("long").alias("priced"))


def later_hits(queries: DataFrame, listings: DataFrame) -> DataFrame:
    """Per search, the listings first seen after it was asked that meet its conditions.

    Returns ``query_id``, ``hits``, and id, price and currency of the cheapest hit (ties go
    to the smallest id).  A price range is put together from blocks of prices that many
    searches share, and a listing counts once in each block that it lies in.  Counts and
    minima run backwards in time, within each hour and over the hours after it, so searches
    and listings are never paired.
    """
    group = F.xxhash64("_k", "level", "block").alias("group")
    asked = Q.conditions(Q.tag_query_intents(queries)).join(queries.select("query_id", F.col("asked_at").alias("at")), "query_id")
    asked = materialize(_price_blocks(asked).select("query_id", "at", "_k", group))

    offers = listings.select(
        F.col("first_seen").alias("at"), F.struct("price_cents", "id", "currency").alias("best"), Q.fold(F.col("color")).alias("f_color"),
        Q.fold(F.col("brand")).alias("f_brand"), "category", F.col("price_cents").cast("bigint").alias("price"))
    keyed = offers.select("at", "best", "price", F.explode(Q.condition_keys()).alias("_k")).join(
        small_side(asked.select("_k").distinct()), "_k", "left_semi")
    levels = F.array(*_blocks_around("price"), F.struct(F.lit(_BLOCK_LEVELS + 1).alias("level"), F.lit(0).cast("long").alias("block")))
    hits = keyed.select("at", "best", "_k", F.inline(F.array_compact(levels))).select("at", "best", group).join(
        small_side(asked.select("group").distinct(), Q.SENT_ENTRIES), "group", "left_semi").withColumn("query_id", F.lit(None).cast("long"))
    events = hits.unionByName(asked.select("query_id", "at", "group", F.lit(None).cast(hits.schema["best"].dataType).alias("best")))
    events = materialize(events.withColumn("hour", F.floor(F.unix_seconds("at") / 3600)))

    figures = lambda n, best, over: (F.sum(n).over(over).alias("hits"), F.min(best).over(over).alias("best"))
    # Of a search and a listing at the same time, the search comes first: the listing is no later one.
    within = Window.partitionBy("group", "hour").orderBy(F.desc("at"), F.col("query_id").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    near = events.withColumn("n", F.col("best").isNotNull().cast("long")).select("group", "hour", "query_id", *figures("n", "best", within))
    hours = events.groupBy("group", "hour").agg(F.count("best").alias("n"), F.min("best").alias("best"))
    after = Window.partitionBy("group").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    later = hours.select("group", "hour", *figures("n", "best", after)).withColumnsRenamed({"hits": "more", "best": "other"})
    found = near.where("query_id is not null").join(later, ["group", "hour"]).groupBy("query_id").agg(
        F.sum(F.col("hits") + F.coalesce("more", F.lit(0))).alias("hits"), F.min(F.least("best", "other")).alias("best"))
    # A range without prices has no blocks.
    best = F.col("best")
    return queries.select("query_id").join(found, "query_id", "left").select(
        "query_id", F.coalesce("hits", F.lit(0)).cast("long").alias("hits"), best["id"].alias("cheapest_id"),
        best["price_cents"].cast("int").alias("cheapest_price_cents"), best["currency"].alias("cheapest_currency"))
