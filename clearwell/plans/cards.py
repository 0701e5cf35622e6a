"""Following cards through the clearing records without showing their numbers.

Clear card numbers exist only within a projection.  What is shuffled or
written carries a token in their place.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwell.functions.tokens import keyed_token
from clearwell.operators.decrypt import decrypt_card_numbers
from clearwell.session import work_area
from clearwell.sources.tables import Tables

PURCHASES, CHARGEBACK = (1240, 1244), 1442


def finished_records(t: Tables) -> DataFrame:
    """Records of finished loads, with the clear card number ``numtar_p02``."""
    finished = t.load_ledger.where(F.col("status") == "F").select("load_id")
    return decrypt_card_numbers(t.clearing_txns.join(finished, "load_id", "left_semi"), t.load_ledger)


def purchase_points(records: DataFrame) -> DataFrame:
    """(merchant, n_cards, n_charged_back, share) from (card, merchant, message, day).

    ``n_charged_back`` counts a merchant's cards that another merchant's sale
    was charged back on, on a later day than their first purchase here.  Each
    card keeps its last chargeback, and the last at any other merchant than
    that one's; these two decide for every merchant, so no pairs of
    merchants are made.  Rows without card or merchant are left out, and
    repeated rows change nothing.
    """
    known = records.where((F.trim("card") != "") & (F.col("merchant") != ""))
    visits = known.groupBy("card", "merchant").agg(
        F.min(F.when(F.col("message").isin(*PURCHASES), F.col("day"))).alias("first_purchase"),
        F.max(F.when(F.col("message") == CHARGEBACK, F.col("day"))).alias("last_chargeback"))
    charged = visits.where("last_chargeback is not null").select("card", "merchant", "last_chargeback")
    last = charged.groupBy("card").agg(F.max(F.struct("last_chargeback", "merchant")).alias("last"))
    elsewhere = F.when(F.col("merchant") != F.col("last.merchant"), F.col("last_chargeback"))
    backs = charged.join(last, "card").groupBy("card", "last").agg(F.max(elsewhere).alias("other"))
    at = F.when(F.col("merchant") == F.col("last.merchant"), F.col("other")).otherwise(F.col("last.last_chargeback"))
    cards = visits.where("first_purchase is not null").join(backs, "card", "left").select("merchant", (at > F.col("first_purchase")).alias("hit"))
    points = cards.groupBy("merchant").agg(F.count(F.lit(1)).alias("n_cards"), F.count_if("hit").alias("n_charged_back"))
    return points.withColumn("share", F.col("n_charged_back") / F.col("n_cards"))


def common_purchase_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each merchant, how many of its cards were later charged back elsewhere.

    Merchants with a high share are where card data may have been stolen.
    """
    token = keyed_token(secrets.token_bytes(32))
    rows = finished_records(Tables(spark, tables_dir)).where(F.col("idemen_p00").isin(*PURCHASES, CHARGEBACK) & (F.trim("numtar_p02") != ""))
    return purchase_points(rows.select(
        token("numtar_p02").alias("card"), F.rtrim("ideest_p42").alias("merchant"), F.col("idemen_p00").alias("message"), F.col("session_date").alias("day")))


def publish_masked_transactions(spark: SparkSession, tables_dir: str, secret: bytes | None = None, root: str | None = None) -> DataFrame:
    """Clearing records of finished loads with ``card_bin`` and ``card_token`` in place of the card number.

    The table written under ``root``, where none may be yet, has all other
    stored columns.  The same
    ``secret`` gives a card the same token in every run; without one, a secret
    made for this run is used and forgotten, so cards can be followed within
    this table only.
    """
    token = keyed_token(secret or secrets.token_bytes(32))
    rows = finished_records(Tables(spark, tables_dir))
    masked = rows.withColumns({"card_bin": F.substring("numtar_p02", 1, 8), "card_token": token("numtar_p02")}).drop("numtar_p02", "numtar_p02_raw")
    path = f"{root or work_area(spark, 'masked')}/masked_transactions"
    masked.write.parquet(path)
    return spark.read.schema(masked.schema).parquet(path).select("load_id", "record_no", "file_code", "session_date", "card_bin", "card_token")
