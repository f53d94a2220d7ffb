"""Where fingerprints rest and visit in the trees that find near pairs."""

import collections

import numpy as np
import pyarrow as pa
import pytest

from shelfspark.llm import simhash as S


@pytest.mark.parametrize("points", [1, 4, 9])
def test_near_fingerprints_meet_in_few_leaves(points):
    rng = np.random.default_rng(3)
    base = [0, 2**64 - 1, *rng.integers(0, 2**64, 60, dtype=np.uint64).tolist()]
    pairs = [(x, x ^ sum(1 << int(b) for b in rng.choice(64, k, replace=False))) for x in base for k in (1, 2, 3, 4)]
    prints = np.unique(np.array(pairs, np.uint64))
    rests, reached = collections.defaultdict(set), collections.defaultdict(set)
    for rows in S._leaves(4, points)([pa.record_batch([pa.array(prints.view(np.int64))], ["print"])]):
        for leaf, value, visits in zip(*(rows[c].to_pylist() for c in ("leaf", "print", "visits"))):
            reached[value % 2**64].add(leaf)
            if not visits:
                rests[value % 2**64].add(leaf)
    assert all(rests[a] & reached[b] or rests[b] & reached[a] for a, b in pairs)
    assert max(map(len, reached.values())) <= 64 + 3
