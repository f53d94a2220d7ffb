"""Reports on logged searches, compared with nested loops over whole tables."""

import re
import unicodedata
from collections import Counter

import pytest

from shelfspark.operators import search_reports as A
from shelfspark.tables import read_table

COLORS, BRANDS = ["red", "blue", "black", "white"], ["louis vuitton", "gucci", "nike", "adidas"]


def folded(text):
    return "".join(c for c in unicodedata.normalize("NFD", (text or "").lower()) if not unicodedata.combining(c))


def conditions(query):
    """The tests that an item must pass, one for each condition of the search."""
    q, out = query.lower(), []
    numbers = [int(float(n)) for n in re.findall(r"-?[0-9]+\.?[0-9]*", q)[:2]]
    for field, words in (("color", COLORS), ("brand", BRANDS)):
        if word := next((w for w in words if w in q), None):
            out.append(lambda it, f=field, w=word: folded(it[f]) == w)
    if "bag" in q:
        out.append(lambda it: it["category"] == "Clothing")
    within = lambda low, high: out.append(lambda it: it["price_cents"] is not None and low <= it["price_cents"] <= high)
    no_end = 1 << 62
    if any(w in q for w in ("cheap", "affordable", "budget", "under")):
        within(-no_end, numbers[0] if numbers else 40000)
    if any(w in q for w in ("luxury", "costliest")):
        within(numbers[0] if numbers else 75000, no_end)
    if any(w in q for w in ("range", "between")):
        within(numbers[0] if numbers else 0, numbers[1] if len(numbers) > 1 else 100000)
    return out


@pytest.fixture(scope="module")
def queries(spark, sf001):
    return read_table(spark, sf001, "shopper_queries").select("query_id", "query", "asked_at").collect()


def test_a_listing_at_the_time_of_a_search_is_no_later_one(spark):
    # Made-up searches and listings around one hour's end.
    searches = spark.sql("select id query_id, '' query, timestamp'2026-01-01 10:59:59' + make_interval(0, 0, 0, 0, 0, 0, id) asked_at from range(3)")
    listings = spark.sql("""select id, timestamp'2026-01-01 11:00:00' first_seen, int(5 - id) price_cents, 'EUR' currency,
                                   string(null) color, string(null) brand, string(null) category from range(2)""")
    got = sorted(map(tuple, A.later_hits(searches, listings).collect()))
    assert got == [(0, 2, 1, 4, "EUR"), (1, 0, None, None, None), (2, 0, None, None, None)]


def test_searches_and_later_listings_are_not_paired(spark, monkeypatch):
    # Made-up searches, each with a price range of its own that holds all made-up listings.
    searches = spark.sql("select id query_id, concat('range ', id, ' ', 90000 + id) query, timestamp'2026-01-01 00:00:00' asked_at from range(200)")
    listings = spark.sql("""select id, timestamp'2026-01-02 00:00:00' first_seen, int(1000 + id) price_cents, 'EUR' currency,
                                   string(null) color, string(null) brand, string(null) category from range(2000)""")
    stored = []
    keep = A.materialize
    monkeypatch.setattr(A, "materialize", lambda rows: stored.append(keep(rows)) or stored[-1])
    got = {tuple(r) for r in A.later_hits(searches, listings).collect()}
    assert got == {(i, 2000, 0, 1000, "EUR") for i in range(200)}
    assert max(rows.count() for rows in stored) < 40_000


def most_rows(plan):
    """The largest number of rows that any step of an executed plan gave out."""
    name = plan.getClass().getSimpleName()
    if name == "AdaptiveSparkPlanExec":
        return most_rows(plan.executedPlan())
    if name.endswith("QueryStageExec"):
        return most_rows(plan.plan())
    rows = plan.metrics().get("numOutputRows")
    below = plan.children()
    return max([rows.get().value() if rows.isDefined() else 0, *(most_rows(below.apply(i)) for i in range(below.size()))])


def test_searches_and_products_are_not_paired(spark, monkeypatch):
    # Made-up searches, each with price conditions of its own, and made-up products with up to three items.
    texts = [*(f"range {i} {2900 - i}" for i in range(300)), *(f"red nike {w} {i}" for i in range(0, 3000, 250) for w in ("cheap", "luxury", "cheap luxury")),
             "cheap luxury", "cheap luxury bag", "cheap red luxury range", "luxury between", "budget between 900 400", "range 900 400", "nike", "blue bag",
             "cheap 99999999999999999999999999999999999999999", "range 5 99999999999999999999999999999999999999999", "shoes"]
    searches = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "query_id long, query string").selectExpr("*", "timestamp'2026-01-01' asked_at")
    item = lambda i, k: {"id": 3 * i + k, "color": ["Red", "blue", None][(i + k) % 3], "brand": ["nike", "Gucci", "other", None][(i // 3 + k) % 4],
                         "category": ["Clothing", None][(i * k) % 2], "price_cents": None if (i + k) % 7 == 0 else (i * 7 + k * 911) % 3000 * (1 + 30 * (i % 2))}
    products = [(f"p{i}", [item(i, k) for k in range(i % 4)]) for i in range(1, 1000)]
    docs = spark.createDataFrame(
        products, "canonical_key string, items array<struct<id: long, color: string, brand: string, category: string, price_cents: int>>")
    stored = []
    keep = A.materialize
    monkeypatch.setattr(A, "materialize", lambda rows: stored.append(keep(rows)) or stored[-1])
    report = A.search_gaps(searches, docs)
    got = {r.query_text: (r.match_all, r.match_any) for r in report.collect()}
    want = {}
    for text in texts:
        tests = [] if text.startswith("cheap 999") else conditions(text)
        want[text] = (sum(not tests or any(all(t(it) for t in tests) for it in items) for _, items in products),
                      sum(not tests or any(any(t(it) for t in tests) for it in items) for _, items in products))
    assert {t: (got.get(t), want[t]) for t in texts if got.get(t) != want[t]} == {}
    assert max(most_rows(report._jdf.queryExecution().executedPlan()), *(rows.count() for rows in stored)) < 60_000
