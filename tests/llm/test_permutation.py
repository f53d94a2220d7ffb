"""The order in which the mix takes the blocks of a source."""

import numpy as np
import pytest

from shelfspark.llm.mixing import mixed_documents, permuted


@pytest.mark.parametrize("count", [1, 2, 3, 4, 5, 255, 256, 257, 4650, 100_003])
def test_every_block_comes_once_in_a_mixed_order(count):
    index = np.arange(count)
    found = [permuted(index, np.full(count, count), np.full(count, source)) for source in range(2)]
    for order in found:
        assert (np.sort(order) == index).all()
    if count > 200:
        assert (found[0] != found[1]).mean() > 0.9
        # Neighbours don't stay together, and early draws reach all parts of the source.
        assert all((np.abs(np.diff(order)) == 1).mean() < 0.05 for order in found)
        assert all(abs(order[: count // 2].mean() / count - 0.5) < 0.1 for order in found)


def test_the_mix_runs_each_python_function_once(spark):
    documents = spark.createDataFrame([(i, "a b c " * 40, "ab"[i % 2]) for i in range(20)], "doc_id long, text string, source string")
    plan = mixed_documents(documents)._jdf.queryExecution().optimizedPlan().toString()
    # One places the drawn blocks, one cuts the texts.
    assert plan.count("ArrowEvalPython") == 2
