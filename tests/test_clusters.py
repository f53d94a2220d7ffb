"""Leader clusters and pair agreement, compared with plain walks over made-up rows."""

import itertools
import random

import numpy as np
import pytest

from shelfspark.operators import clustering as C
from shelfspark.operators.resolve import pair_agreement

THRESHOLD = 0.8


def similar(a, b):
    return a @ b / (np.linalg.norm(a) * np.linalg.norm(b)) >= THRESHOLD


def walk(vectors, known=()):
    """Leader of each row in ascending id; ``known`` are leaders from the start."""
    leaders, chosen = dict(known), {}
    for i in sorted(vectors):
        chosen[i] = min((j for j, v in leaders.items() if similar(v, vectors[i])), default=i)
        if chosen[i] == i:
            leaders[i] = vectors[i]
    return chosen


def frame(spark, vectors):
    rows = [(int(i), [float(x) for x in v]) for i, v in vectors.items()]
    return spark.createDataFrame(rows, "id long, vec array<float>").repartition(3)


@pytest.fixture(params=[C.HEAD_ROWS, 16])
def heads(request, monkeypatch):
    monkeypatch.setattr(C, "HEAD_ROWS", request.param)
    monkeypatch.setattr(C, "_STRIP", 7)


def scattered(n, seed, first=0):
    rng = np.random.default_rng(seed)
    centers = rng.standard_normal((9, 6))
    ids = rng.permutation(np.arange(first, first + 3 * n))[:n]
    return {int(i): (centers[rng.integers(9)] + 0.45 * rng.standard_normal(6)).astype(np.float32) for i in ids}


def test_leaders_equal_a_walk(spark, heads):
    vectors = scattered(70, 1)
    got = {r.id: r.leader_id for r in C.lead_in_order(frame(spark, vectors), THRESHOLD).collect()}
    assert got == walk(vectors) and 1 < len(set(got.values())) < len(got)
    assert C.lead_in_order(frame(spark, vectors).limit(0), THRESHOLD).count() == 0


def test_a_chain_and_a_large_group(spark, monkeypatch):
    monkeypatch.setattr(C, "HEAD_ROWS", 32)
    # Each row of the chain is similar to the next one only; 100 equal rows follow.
    chain = {i: np.array([float(i <= k < i + 6) for k in range(50)]) for i in range(40)}
    group = {100 + i: np.ones(50) for i in range(100)}
    passes, claim = [], C.claim_by_leaders
    monkeypatch.setattr(C, "claim_by_leaders", lambda *a, **k: passes.append(1) or claim(*a, **k))
    got = {r.id: r.leader_id for r in C.lead_in_order(frame(spark, chain | group), THRESHOLD).collect()}
    assert got == walk(chain | group)
    assert {got[i] for i in group} == {100} and len(passes) <= 3


def test_new_rows_join_known_leaders(spark, heads):
    # Some new rows have smaller ids than known ones.
    old, new = scattered(40, 1, first=50), scattered(60, 2)
    new = {i: v for i, v in new.items() if i not in old} | {900 + i: v + 0.01 for i, v in enumerate(list(old.values())[:9])}
    leaders = {i: old[i] for i, leader in walk(old).items() if i == leader}
    got = {r.id: (r.leader_id, r.is_known) for r in C.match_to_leaders(frame(spark, new), frame(spark, leaders), THRESHOLD).collect()}
    assert got == {i: (leader, leader in leaders) for i, leader in walk(new, leaders).items()}
    assert {known for _, known in got.values()} == {True, False}


def test_agreement_counts_pairs(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice("aaab"), rng.choice(["x", "x", "y", None])) for i in range(60)]
    kept = [r for r in rows if r[2]]
    pairs = [(p[1] == q[1], p[2] == q[2]) for p, q in itertools.combinations(kept, 2)]
    want = (len(kept), pairs.count((True, True)), pairs.count((True, False)), pairs.count((False, True)))
    keyed = spark.createDataFrame(rows, "id long, rule string, other string")
    got = pair_agreement(keyed, "rule", "other").first()
    assert tuple(got)[:2] == ("rule", "other") and tuple(got)[2:6] == want
    assert got.agreement == pytest.approx(sum(a == b for a, b in pairs) / len(pairs))
    assert tuple(pair_agreement(keyed.limit(0), "rule", "other").first())[2:] == (0, 0, 0, 0, 1.0)
