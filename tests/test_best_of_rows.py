import numpy as np

from shelfspark.operators import similarity as Y


def test_largest_values_of_each_row_with_ties():
    values = np.random.default_rng(3).integers(0, 9, (200, 50)) / 8
    for k in (1, 10, 50):
        rows, cols = Y._best_of_each_row(values, k)
        assert (rows == np.repeat(np.arange(200), k)).all()
        assert (cols.reshape(200, k) == np.argsort(-values, axis=1, kind="stable")[:, :k]).all()


def test_only_the_largest_values_are_sorted(monkeypatch):
    sizes, sort = [], np.lexsort
    monkeypatch.setattr(np, "lexsort", lambda keys: sizes.append(len(keys[0])) or sort(keys))
    Y._best_of_each_row(np.random.default_rng(4).random((100, 2000)), 10)
    assert sizes == [1000]
