"""Keys, golden records, clusters and similarity on small rows built here, against brute force."""

import numpy as np
from pyspark.sql import functions as F

from shelfspark.operators import resolve as R
from shelfspark.operators import similarity as Y
from shelfspark.operators.util import dense_number
from shelfspark.plans.loads import rebuild_tables
from shelfspark.tables import LISTING_COLUMNS, LISTING_NAMES, conform

LISTING = ("id long, brand string, title string, image_url string, price_cents int, currency string, "
           "seller_url string, category string, size string, color string")


def test_rule_key_sample_pair(spark):
    rows = [(1, "Levi's", "Levi's 501", "https://i.example/a.jpg", 4500, "USD", "u1", None, None, None),
            (2, "Levi's", "501 Levi's", "https://i.example/b.jpg", 4200, "USD", "u2", None, None, None)]
    df = spark.createDataFrame(rows, LISTING)
    keys = {r.id: r.hash_key for r in R.group_by_rule_key(df).collect()}
    assert keys[1] == "df55a85a2d6c6178eb1757e6d481d1e5"
    stats = R.dedupe_statistics(R.group_by_rule_key(df.filter("id = 1").unionByName(
        df.filter("id = 2").withColumn("title", F.lit("Levi's 501"))))).first()
    assert (stats.listings, stats.products, stats.percent_removed) == (2, 1, 50.0)


def test_golden_record_rules(spark):
    rows = [(1, "Acme", "Short", None, 500, "USD", "a", "C1", "10", "red"),
            (2, "acme", "Longer title", "img2", 300, "GBP", "", "C2", "11", "blue"),
            (3, "acme", "Longer title", "img3", 300, "USD", None, "C3", "12", "red"),
            (4, None, "", "img4", 900, "USD", "d", "C4", "13", "red")]
    df = spark.createDataFrame(rows, LISTING).withColumn("hash_key", F.lit("k"))
    g = R.build_canonical_products(df).first()
    assert (g.category, g.image_url, g.size_norm, g.color_norm) == ("C1", None, "10", "red")
    assert (g.min_price_cents, g.currency) == (300, "GBP")
    assert g.title == "Longer title" and g.brand == "acme"
    assert g.source_ids == [1, 2, 3, 4] and g.seller_urls == ["a", "d"] and g.member_count == 4
    links = {r.source_id: r.is_primary for r in R.build_product_links(df).collect()}
    assert links == {1: True, 2: False, 3: False, 4: False}


def test_same_price_and_scaling(spark):
    df = spark.createDataFrame([(1, "k", 1, 500), (2, "k", 1, 500), (3, "k", 1, 400)],
                               "id long, hash_key string, leader_id long, price_cents int")
    assert sorted(r.id for r in R.drop_same_price_offers(df).collect()) == [1, 3]
    s = spark.createDataFrame([(1, "k", 100), (2, "k", 150), (3, "k", 200), (4, "s", 7)],
                              "id long, hash_key string, price_cents int")
    got = {r.id: r.normalized_price for r in R.scale_prices_in_group(s).collect()}
    assert got == {1: 0.0, 2: 0.5, 3: 1.0, 4: 0.0}


def test_similar_pairs_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((6, 16))
    vecs = [base[i % 6] + 0.3 * rng.standard_normal(16) for i in range(60)] + [np.zeros(16)]
    df = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vecs)], "listing_id long, embedding array<float>")
    f = np.array([np.asarray(v, dtype=np.float32).astype(np.float64) for v in vecs])
    norms = np.linalg.norm(f, axis=1)
    want = set()
    for i in range(len(vecs)):
        for j in range(i + 1, len(vecs)):
            if norms[i] > 0 and norms[j] > 0 and f[i] @ f[j] / (norms[i] * norms[j]) >= 0.8:
                want.add((i, j))
    got = {(r.a, r.b) for r in Y.similar_pairs(df, 0.8, block_size=16).collect()}
    assert got == want and want
    approx = {(r.a, r.b) for r in Y.similar_pairs_approx(df, 0.8, block_size=16).collect()}
    assert approx <= want and len(approx) >= 0.95 * len(want)


def test_top_k_exact(spark):
    rng = np.random.default_rng(5)
    c = rng.standard_normal((50, 8))
    q = rng.standard_normal((7, 8))
    cands = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(c)], "id long, vec array<float>")
    qs = spark.createDataFrame([(100 + i, [float(x) for x in v]) for i, v in enumerate(q)], "id long, vec array<float>")
    got = Y.top_k_exact(qs, cands, k=5, block_size=16).collect()
    c32 = c.astype(np.float32).astype(np.float64)
    q32 = q.astype(np.float32).astype(np.float64)
    for qi in range(7):
        sims = (c32 @ q32[qi]) / (np.linalg.norm(c32, axis=1) * np.linalg.norm(q32[qi]))
        want = list(np.argsort(-sims, kind="stable")[:5])
        mine = [r.listing_id for r in sorted([r for r in got if r.query_id == 100 + qi], key=lambda r: r.rank)]
        assert mine == want


def test_dense_number_matches_row_number(spark):
    df = spark.range(0, 500).withColumn("g", (F.col("id") * 7919) % 113)
    out = dense_number(df, [F.col("g"), F.col("id")], start=10, name="n").collect()
    ordered = sorted(out, key=lambda r: (r.g, r.id))
    assert [r.n for r in ordered] == list(range(10, 510))


def test_groups_are_joined_only_where_their_values_are_read(spark):
    df = spark.createDataFrame([(1, "Acme", "Lamp", None, 500, "USD", "a", None, None, None)], LISTING)
    grouped = R.group_by_rule_key(df)
    plan = lambda rows: rows._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" in plan(grouped) and "Join" not in plan(R.build_canonical_products(grouped))


def test_rebuilt_links_of_repeated_and_missing_ids(spark):
    # Made up for this test: id 1 comes twice, one row has no id, one no text, one no price.
    rows = [(1, "Acme", "Lamp", 500, "a"), (1, "Acme", "Lamp", 400, "b"), (2, "Acme", "Lamp", 300, "c"),
            (None, "Acme", "Lamp", 200, "d"), (3, None, None, 100, None), (4, "Acme", "Lamp", None, "e")]
    listings = spark.createDataFrame(rows, "id long, brand string, title string, price_cents int, seller_url string")
    products, links = rebuild_tables(conform(listings.select(
        "*", *[F.lit(None).alias(c) for c in LISTING_NAMES if c not in listings.columns]), LISTING_COLUMNS), "2026-07-01T00:00:00Z")
    assert sorted((r.id, r.title, r.min_price_cents) for r in products.collect()) == [(1, "Lamp", 200), (2, "", 100)]
    found = sorted((r.canonical_id, r.source_id, r.is_primary, r.price_cents) for r in links.collect())
    assert found == [(1, 1, True, 400), (1, 1, True, 400), (1, 1, True, 500), (1, 1, True, 500), (1, 2, False, 300), (2, 3, True, 100)]
    assert sorted(r.id for r in links.collect()) == [1, 2, 3, 4, 5, 6]
    assert rebuild_tables(listings.limit(0).select(*[F.lit(None).cast(t).alias(c) for c, t in LISTING_COLUMNS]), "2026-07-01T00:00:00Z") is None
