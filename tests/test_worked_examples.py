"""Worked examples of the clearing rules on small rows built in the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clearwell.operators import accounts as acc
from clearwell.operators import interchange as ic
from clearwell.operators import ledger as lg
from tests.rows import txns

# Card numbers below are made up for the tests.
PRODUCT_PAN = "9900000500000001"
UNKNOWN_PAN = "9911111100000001"


def bins(spark):
    return spark.createDataFrame(
        [("99000005", "0105", "21"), ("99000006", "0108", None)], "bin string, issuer_bank string, product string"
    )


CLASS_CASES = [
    ({}, "01", None, "00000000  200"),
    ({"tipmov_p48": "d"}, "02", None, "00000000  200"),
    ({"punser_p22": "500000100000"}, "04", None, "00000000  200"),
    ({"punser_p22": "100000103000"}, "13", "01", "00000000  200"),
    ({"indpre_p48": "04", "punser_p22": "500000100000"}, "07", None, "00000000  200"),
    ({"tiptra_p48": "200"}, "09", None, "00000000  200"),
    ({"tiptra_p48": "201", "pan": PRODUCT_PAN}, "08", "21", "0000000021200"),
    ({"tiptra_p48": "201", "pan": UNKNOWN_PAN}, "08", "  ", "00000000  200"),
    ({"tiptra_p48": "201", "filler_p48": "0000"}, "08", None, "0000  "),
    ({"idemen_p00": 1442, "tipmov_p48": "a", "pan": PRODUCT_PAN}, "11", "21", "0000000021200"),
    (
        {"idemen_p00": 1444, "punser_p22": "500000100000", "tipmov_p48": "a", "pan": PRODUCT_PAN},
        "12", "21", "00000000  200",
    ),
    ({"idemen_p00": 1744}, "10", None, "00000000  200"),
]


@pytest.mark.parametrize("change,klass,subtype,filler", CLASS_CASES)
def test_class_subtype_and_product_code(spark, change, klass, subtype, filler):
    change = dict(change)
    pan = change.pop("pan", UNKNOWN_PAN)
    rows = txns(spark, [change]).withColumn("numtar_p02", F.lit(pan))
    rows = acc.derive_subtype(acc.attach_product(acc.classify_transactions(rows), bins(spark)))
    rows = acc.patch_product_code(rows)
    r = rows.select("txn_class", "subtype", "filler_p48").first()
    assert (r.txn_class, r.subtype, r.filler_p48) == (klass, subtype, filler)


def _split(spark, signs, amount=10000, matched=True, share="0", mov="c", percent="1.5"):
    row = {
        "imptra_p04": Decimal(amount), "tipmov_p48": mov,
        **{f"sigcu{i + 1}_p46": s for i, s in enumerate(signs)},
        **{f"impcu{i + 1}_p46": Decimal(v) for i, v in enumerate((200, 50, 100, 30))},
    }
    df = txns(spark, [row]).withColumns(
        {
            "share": F.lit(Decimal(share)).cast("decimal(5,2)"),
            "n_matches": F.lit(1 if matched else 0).cast("bigint"),
            "percent": F.lit(Decimal(percent)).cast("decimal(7,4)"),
            "fixed_fee": F.lit(Decimal("0.05")).cast("decimal(10,4)"),
            "mcc_pct": F.lit(None if matched or mov != "c" else Decimal("0.024")).cast("decimal(30,10)"),
            "fx": F.lit(Decimal(20)).cast("decimal(18,6)"),
        }
    )
    r = ic.split_fees(df).first()
    return r.total, r.fee1, r.fee2, r.sign3, r.fee3


def d(x):
    return None if x is None else Decimal(x)


@pytest.mark.parametrize(
    "signs,kw,expected",
    [
        ("CCCC", {}, ("350", "150", "100", "C", "100")),
        ("CCCD", {"share": "0.25"}, ("302.5", "150", "100", "C", "52.5")),
        ("DDDD", {}, ("-380", "150", "100", "D", "630")),
        ("CCCC", {"amount": 300}, ("350", "5", "100", "C", "245")),
        ("CCCC", {"matched": False}, ("350", "240", "0", "C", "110")),
        ("CCCC", {"matched": False, "mov": "a"}, ("350", None, "0", "C", None)),
    ],
)
def test_fee_split(spark, signs, kw, expected):
    total, fee1, fee2, sign3, fee3 = _split(spark, signs, **kw)
    assert (total, fee1, fee2, sign3, fee3) == (d(expected[0]), d(expected[1]), d(expected[2]), expected[3], d(expected[4]))


def test_fee_split_balances(spark):
    total, fee1, fee2, sign3, fee3 = _split(spark, "CDCD", share="0.25")
    assert fee1 + fee2 + (-fee3 if sign3 == "D" else fee3) == total


def test_settlement_tag_example(spark):
    df = spark.createDataFrame(
        [("02", 0 + 1, 123, "105", "108", Decimal(5), Decimal(16), False)],
        "txn_class string, tier int, account_id bigint, bank_code string, issuer_bank string, "
        "islr_rate decimal(5,2), iva_rate decimal(5,2), tax_miss boolean",
    )
    assert df.select(acc.settlement_tag_expr()).first()[0] == "02000123010501080000500016"
    none = df.withColumns({"tier": F.lit(0), "issuer_bank": F.lit("0099"), "tax_miss": F.lit(True)})
    assert none.select(acc.settlement_tag_expr()).first()[0] == "00000000000000990000000000"


def test_rate_text(spark):
    df = spark.createDataFrame([(Decimal("16.00"),), (Decimal("0.50"),), (Decimal("12.50"),), (Decimal("0"),)], "r decimal(5,2)")
    from clearwell.functions.text import number_text, pad_left

    got = [r[0] for r in df.select(pad_left(number_text("r"), 5)).collect()]
    assert got == ["00016", "000.5", "012.5", "00000"]


def _links(spark, rows):
    return spark.createDataFrame(
        [(i + 1, "BM", "M1", t, f"ACC{i}", "0105") for i, t in enumerate(rows)],
        "account_id bigint, acquirer string, merchant string, account_type string, account_no string, bank_code string",
    )


def test_account_tiers(spark):
    base = txns(spark, [{"punser_p22": "500000100000"}])  # class 04
    base = acc.attach_acquirer(acc.derive_subtype(acc.attach_product(
        acc.classify_transactions(base.withColumn("numtar_p02", F.lit(UNKNOWN_PAN))), bins(spark))))
    one = acc.resolve_account(base, _links(spark, ["01", "02", "02"])).first()
    assert (one.tier, one.account_id, one.account_failed) == (2, 1, False)
    two = acc.resolve_account(base, _links(spark, ["02", "02"])).first()
    assert (two.tier, two.account_id, two.account_failed) == (3, None, True)
    none = acc.resolve_account(base, _links(spark, ["21"])).first()
    assert (none.tier, none.account_id) == (0, None)


def test_previous_slot_rolls_back_over_month_end(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 0, 10),)], "t timestamp_ntz")
    day, hour = lg.previous_slot_of(F.col("t"))
    r = df.select(day.alias("d"), hour.alias("h")).first()
    assert (r.d, r.h) == (dt.date(2024, 2, 29), "23")


def test_verify_alerts(spark):
    ledger = spark.createDataFrame(
        [(i, dt.date(2024, 1, 1), f"F{i}", "01", "E" if i < 2 else "F") for i in range(5)],
        "load_id bigint, session_date date, file_code string, process_hour string, status string",
    )
    slots = spark.createDataFrame([(dt.date(2024, 1, 1), "00"), (dt.date(2024, 1, 1), "01")], "session_date date, process_hour string")
    got = sorted((r.process_hour, r.alert, r.n_loads, r.n_failed) for r in lg.verify_loads(ledger, slots, expected=5).collect())
    assert got == [("00", "incomplete", 0, 0), ("00", "missing", 0, 0), ("01", "failed", 5, 2)]


@pytest.mark.parametrize("merchants,want", [
    ([("M1", 1, 1, 2, 1)], (Decimal("3.00"), Decimal("16.00"), False, False)),
    # The second row's VAT code has no rate, so it forms no pair.
    ([("M1", 1, 1, 2, 1), ("M1 ", 2, 9, 2, 9)], (Decimal("3.00"), Decimal("16.00"), False, False)),
    ([("M1", 1, 1, 2, 1), ("M1", 2, 1, 2, 1)], (None, None, False, True)),
    ([("M1", 3, 1, 3, 1)], (None, None, False, True)),
    ([("M1", None, 1, 2, 1)], (None, None, True, False)),
    ([("M1", 2, 1, 1, 1)], (None, Decimal("16.00"), False, False)),
    ([], (None, None, True, False)),
])
def test_tax_rates_count_complete_pairs(spark, merchants, want):
    codes = spark.createDataFrame(merchants, "merchant string, islr_credit int, iva_credit int, islr_debit int, iva_debit int")
    rates = spark.createDataFrame(
        [("ISLR", 1, Decimal("3.00")), ("ISLR", 2, None), ("ISLR", 3, Decimal("5.00")), ("ISLR", 3, Decimal("5.00")), ("IVA", 1, Decimal("16.00"))],
        "tax string, code int, rate decimal(5,2)")
    row = acc.attach_tax_rates(txns(spark, [{}]), codes, rates).first()
    assert (row.islr_rate, row.iva_rate, row.tax_miss, row.tax_failed) == want
