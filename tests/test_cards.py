"""Card reports against plain searches of the same rows."""

import os
from collections import Counter, defaultdict

import pytest

from clearwell.plans.cards import common_purchase_points, finished_records, publish_masked_transactions, purchase_points
from clearwell.sources.tables import Tables


@pytest.fixture(scope="module")
def tables_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def records(spark, tables_dir):
    return finished_records(Tables(spark, tables_dir)).select(
        "load_id", "record_no", "numtar_p02", "ideest_p42", "idemen_p00", "session_date").collect()


def search(rows):
    """Merchant: (cards, those charged back elsewhere later), by looking at all chargebacks of each card."""
    first, backs = {}, defaultdict(set)
    for card, merchant, message, day in rows:
        if not (card or "").strip(" ") or not merchant:
            continue
        if message in (1240, 1244):
            first[merchant, card] = min(day, first.get((merchant, card), day))
        elif message == 1442:
            backs[card].add((merchant, day))
    n, hit = Counter(), Counter()
    for (merchant, card), day in first.items():
        n[merchant] += 1
        hit[merchant] += any(m != merchant and d > day for m, d in backs[card])
    return {m: (n[m], hit[m], hit[m] / n[m]) for m in n}


def as_dict(points):
    return {r.merchant: (r.n_cards, r.n_charged_back, r.share) for r in points.collect()}


def test_purchase_points_of_stored_records(spark, tables_dir, records):
    rows = [(r.numtar_p02, (r.ideest_p42 or "").rstrip(" "), r.idemen_p00, r.session_date) for r in records]
    assert as_dict(common_purchase_points(spark, tables_dir)) == search(rows)


def test_purchase_points_with_many_chargebacks(spark):
    """Few cards and merchants, so that days tie and chargebacks fall on the merchant itself."""
    rows = [(f"c{i * 7 % 11}", f"m{i * 5 % 6}", (1240, 1244, 1442, 1444)[i * i % 4 if i % 3 else 2], i * 13 % 17) for i in range(90)]
    rows += [(None, "m1", 1240, 1), ("c1", None, 1240, 1), (" ", "m1", 1240, 1), ("c1", "", 1442, 9), *rows[:20]]
    expected = search(rows)
    assert any(0 < hit < n for n, hit, _ in expected.values())
    assert as_dict(purchase_points(spark.createDataFrame(rows, "card string, merchant string, message int, day int"))) == expected


def test_masked_transactions(spark, tables_dir, records, tmp_path):
    found = publish_masked_transactions(spark, tables_dir, b"made up for this test", str(tmp_path)).collect()
    assert Counter((r.load_id, r.record_no) for r in found) == Counter((r.load_id, r.record_no) for r in records)
    cards = {(r.load_id, r.record_no): r.numtar_p02 for r in records}
    pairs = {(cards[r.load_id, r.record_no], r.card_token) for r in found}
    assert len(pairs) == len({c for c, _ in pairs}) == len({t for _, t in pairs})
    assert all(r.card_bin == (c[:8] if c is not None else None) for r in found for c in [cards[r.load_id, r.record_no]])
    stored = set(Tables(spark, tables_dir).clearing_txns.columns)
    written = set(spark.read.parquet(str(tmp_path / "masked_transactions")).columns)
    assert written == stored - {"numtar_p02", "numtar_p02_raw"} | {"card_bin", "card_token"}
    other = publish_masked_transactions(spark, tables_dir, b"another", str(tmp_path / "other"))
    assert not {r.card_token for r in other.collect()} & {t for _, t in pairs if t}
