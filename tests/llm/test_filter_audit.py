import re
from itertools import permutations
from math import factorial

import pytest
from pyspark.sql import functions as F

from clearwell.llm.filter_audit import audit_filters, flag_documents, neighbour_orders


@pytest.mark.parametrize("size", range(6))
def test_swapping_neighbours_reaches_every_order_once(size):
    order = list(range(size))
    seen = {tuple(order)}
    for swap in neighbour_orders(size):
        order[swap], order[swap + 1] = order[swap + 1], order[swap]
        seen.add(tuple(order))
    assert len(seen) == factorial(size) == len(list(neighbour_orders(size))) + 1


def failed(row, rows):
    text = row[1] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {name for name, fails in {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": row[0] is not None and any(r[0] is not None and r[0] < row[0] and (r[1] or "") == text for r in rows),
    }.items() if fails}


def test_steps_equal_filtering_in_every_order(spark):
    long = " ".join(f"word{i}" for i in range(250))
    texts = [None, "", long, long, long + " #", "same " * 300, "LOUD " * 250, long.upper(), "short", "short", " \x0b a|b", long + " \U0001f600"]
    rows = [(i, t, s, 1) for i, (t, s) in enumerate(zip(texts * 3, ["web", None, "", "book", "web"] * 8))]
    rows += [(2, long, "web", 1), (None, long, "web", 1)]
    labels = [(i, i % 2, int(i % 5 == 0), "x") for i in range(0, 36, 3)] + [(3, 1, 0, "x"), (4, None, 1, "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, good int")
    flagged = flag_documents(documents, spark.createDataFrame(labels, "doc_id long, quality int, toxic int, source string"))
    found = audit_filters(flagged, "source", {n: F.col(n) for n in "ABCDE"}, F.col("good"), F.col("toxic")).collect()

    good, toxic = {l[0] for l in labels if l[1] == 1}, {l[0] for l in labels if l[2] == 1}
    fails = [(r[2] or "", r[0], failed(r, rows)) for r in rows]
    want, shapley = {}, {}
    for part in {f[0] for f in fails}:
        for order in map("".join, permutations("ABCDE")):
            left = [f for f in fails if f[0] == part]
            for step, name in enumerate(order, 1):
                gone = [f for f in left if name in f[2]]
                left = [f for f in left if name not in f[2]]
                all_failing = [f for f in fails if f[0] == part and name in f[2]]
                want[part, order, step] = [
                    len(left), len(gone), len(all_failing) - len(gone), sum(f[2] == {name} for f in all_failing),
                    sum(f[1] in good for f in gone), sum(f[1] in toxic for f in gone)]
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
    assert {(r.part, r.filter_order, r.step): list(r)[3:] for r in found} == {
        k: [*v, shapley[k[0], k[1][k[2] - 1]]] for k, v in want.items()}
    assert len(found) == 3 * 120 * 5


def test_no_documents_give_no_parts(spark):
    none = spark.createDataFrame([], "source string, a boolean")
    assert audit_filters(none, "source", {"A": F.col("a")}, F.col("a"), F.col("a")).count() == 0
