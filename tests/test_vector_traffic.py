"""How far vectors travel: between tasks in proportion to the rows, and never to the driver."""

import numpy as np
import pytest

from shelfspark.operators import clustering as C
from shelfspark.operators import similarity as Y


def vectors(spark, n):
    """Made-up vectors, few of them alike."""
    rng = np.random.default_rng(5)
    return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.standard_normal((n, 12)))], "id long, vec array<float>")


@pytest.fixture
def dealt(spark, monkeypatch):
    """Rows that each vectorized step takes in."""
    rows, frame = [], type(spark.range(1))
    run = frame.mapInArrow
    monkeypatch.setattr(frame, "mapInArrow", lambda self, *a, **k: rows.append(self.count()) or run(self, *a, **k))
    return rows


def test_leaders_stay_off_the_driver(spark, monkeypatch):
    monkeypatch.setattr(C, "HEAD_ROWS", 64)
    for way in ("toArrow", "toPandas", "collect"):
        fetch = getattr(type(spark.range(1)), way)

        def checked(self, *a, fetch=fetch):
            assert "vec" not in self.columns
            return fetch(self, *a)

        monkeypatch.setattr(type(spark.range(1)), way, checked)
    led = C.lead_in_order(vectors(spark, 200), 0.8)
    assert led.count() == 200 and led.where("leader_id = id").count() > 100


def test_copies_for_all_pairs_grow_with_the_rows(spark, dealt):
    for n in (5_000, 20_000):
        Y.similar_pairs(vectors(spark, n), 0.8, "id", "vec")
    assert dealt[1] == 4 * dealt[0]


def test_an_empty_block_adds_no_pairs(spark):
    pair = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [1.0, 0.0])], "id long, vec array<float>")
    assert sorted((r.a, r.b) for r in Y.similar_pairs(pair, 0.8, "id", "vec", block_size=1).collect()) == [(1, 2), (1, 3), (2, 3)]



def test_copies_for_the_nearest_grow_with_the_rows(spark, dealt):
    for n in (10_000, 40_000):
        rows = vectors(spark, n)
        Y.top_k_exact(rows, rows, 3)
    assert dealt[1] == 4 * dealt[0]


def test_no_pass_of_all_leaders_for_a_few_rows(spark, monkeypatch):
    monkeypatch.setattr(C, "HEAD_ROWS", 64)
    passes, claim = [], C.claim_by_leaders
    monkeypatch.setattr(C, "claim_by_leaders", lambda rows, leaders, *a: passes.append((rows.count(), leaders.count())) or claim(rows, leaders, *a))
    led = C.lead_in_order(vectors(spark, 4 * 64 + 1), 0.8)
    assert led.count() == 257 and passes and all(2 * rows > leaders for rows, leaders in passes)
