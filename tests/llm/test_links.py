"""Classes of linked rows, on keys and chains made up for the test."""

import random

import numpy as np
import pytest

from clearwell.llm import links
from clearwell.llm.links import classes, pairs_in_blocks, roots, similar_classes


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    stored = []
    keep = links.stored
    monkeypatch.setattr(links, "stored", lambda rows: stored.append(1) or keep(rows))
    chain = spark.createDataFrame([(i, i + 1) for i in range(1000)], "a long, b long")
    assert {(r["id"], r["class"]) for r in classes(chain).collect()} == {(i, 0) for i in range(1001)}
    assert len(stored) <= 12


def close(table, number):
    """Values at most 1 apart are similar."""
    value = table.column("value").to_numpy()
    pairs = [(a, b) for a, b in pairs_in_blocks(number)] or [(np.zeros(0, int),) * 2]
    a, b = (np.concatenate(side) for side in zip(*pairs))
    alike = np.abs(value[a] - value[b]) <= 1
    return a[alike], b[alike]


@pytest.mark.parametrize("spread", [1, 40, 3000])
def test_heavy_keys_keep_every_link(spread, spark):
    """One key holds most rows: all alike, in some classes, or nearly all apart."""
    rng = random.Random(spread)
    values = [rng.randrange(spread + 1) for _ in range(300)]
    keys = [[0] if i % 7 else [0, i % 5 + 1] for i in range(300)]
    rows = [(k, i, 1 + i % 3) for i, ks in enumerate(keys) for k in ks]
    contents = spark.createDataFrame(list(enumerate(values)), "id long, value long")
    found = similar_classes(spark.createDataFrame(rows, "key long, id long, weight long"), contents, close, 20)
    pairs = np.array([(a, b) for a in range(300) for b in range(a) if abs(values[a] - values[b]) <= 1])
    expected = roots(300, pairs[:, 0], pairs[:, 1])
    named = dict(enumerate(range(300))) | {r["id"]: r["class"] for r in found.collect()}
    assert named == dict(enumerate(expected.tolist()))


def test_no_rows(spark):
    rows = spark.createDataFrame([], "key long, id long, weight long")
    assert similar_classes(rows, spark.createDataFrame([], "id long, value long"), close, 20).count() == 0
