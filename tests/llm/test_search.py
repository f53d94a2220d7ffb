"""Vector search and URL verdicts, compared with plain versions over small made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfspark.llm import url_filter
from shelfspark.llm.exact_search import largest_inner_products
from shelfspark.llm.kdtree_search import chi_square, nearest_neighbours
from shelfspark.llm.url_filter import judge_urls
from shelfspark.llm.vectors import usable_vectors

SCHEMA = "embedding array<float>, vec_id long, vector string"


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.Generator(np.random.PCG64(1))
    made = np.round(rng.standard_normal((600, 8)) * 4) / 4
    made[100:220] = made[100]
    rows = [(v.tolist(), i, "x") for i, v in enumerate(made)]
    odd = [(None, 900, "x"), ([1.0, None], 901, "x"), ([float("nan")] * 8, 902, "x"), ([float("inf")] * 8, 903, "x"), (rows[0][0], None, "x")]
    return made, usable_vectors(spark.createDataFrame(rows + odd + rows[:5], SCHEMA))


def test_exact_search_equals_brute_force(spark, vectors):
    made, usable = vectors
    whole = usable.withColumn("vector", F.transform("vector", lambda x: F.floor(x * 256)))
    got = largest_inner_products(whole.where("vec_id % 50 = 0"), whole, 5).collect()
    scaled, want = np.floor(made * 256).astype(int), []
    for q in range(0, 600, 50):
        order = sorted((-int(scaled[q] @ scaled[i]), i) for i in range(600) if i != q)[:5]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(order, 1)]
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in got) == want
    few = whole.where("vec_id < 3")
    assert largest_inner_products(few, few, 5).count() == 6
    assert largest_inner_products(few.limit(0), few.limit(0), 5).count() == 0


def test_neighbours_are_found_with_exact_distances(vectors):
    made, usable = vectors
    got = nearest_neighbours(usable.where("vec_id % 20 = 0"), usable, 10).collect()
    hits = 0
    for q in range(0, 600, 20):
        distances = np.sqrt(((made - made[q]) ** 2).sum(1))
        order = [i for i in np.lexsort((np.arange(600), distances)) if i != q][:10]
        own = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q)
        assert len(own) == 10 and all(score == pytest.approx(distances[i]) for _, i, score in own)
        hits += sum(score <= distances[order[-1]] + 1e-9 for _, _, score in own)
    assert hits >= 0.9 * 300
    few = usable.where("vec_id < 3")
    assert nearest_neighbours(few, few, 10).count() == 6
    assert nearest_neighbours(few.limit(0), few.limit(0), 10).count() == 0
    assert chi_square(15.507, 8) == pytest.approx(0.95, abs=1e-4)


def test_urls_get_the_longest_rule(spark):
    urls = {
        None: ("", "", None), "no scheme": ("", "", None), "http://A.Example.NET/en/x?q#f": ("a.example.net", "/en/x", "example.net/en/"),
        "https://example.net/EN/": ("example.net", "/EN/", "net/"), "http://notexample.com/de/": ("notexample.com", "/de/", None),
        "x://b.example.com/de/1": ("b.example.com", "/de/1", "example.com/de/"), "http://a.org/fr/": ("a.org", "/fr/", "org/fr/"),
        "http://example.net": ("example.net", "", None), "http://a.b/" + "c" * 5000: ("a.b", "/" + "c" * 5000, None),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.url: r for r in judge_urls(pages).collect()}
    assert {u: (r.host, r.path, r.rule) for u, r in got.items()} == urls
    verdicts = {"example.net/en/": "allow", "org/fr/": "allow", "net/": "block", "example.com/de/": "block"}
    assert all(r.verdict == verdicts[r.rule] for r in got.values() if r.rule)
    assert {r.verdict for r in got.values()} == {"allow", "block"}
    assert judge_urls(pages.limit(0)).count() == 0


def test_all_judged_pages_count_for_other_urls(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "SAMPLE_ROWS", 20)
    verdicts = {f"h{i}.test": ["allow", "block"][i % 2] for i in range(10, 50)}
    urls = [f"http://{host}/fr/" for host in verdicts] * 30 + [f"http://{host}/en/" for host in verdicts]
    pages = spark.createDataFrame([(url,) for url in urls], "url string")
    got = judge_urls(pages, {f"{host}/fr/": verdict for host, verdict in verdicts.items()}).where("rule is null").collect()
    assert {r.host: r.verdict for r in got} == verdicts
