"""Which clearing record each dispute message is about."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwell.functions.cipher import decrypt_stand_in
from clearwell.operators.decrypt import Cipher
from clearwell.plans.ingest import decode_records_of
from clearwell.sources.tables import Tables

ORIGINAL = {
    "orig_file_code": "file_code", "orig_session_date": "session_date", "orig_merchant": "ideest_p42",
    "orig_terminal": "ideter_p41", "orig_amount": "imptra_p04",
}


def link_disputes(messages: DataFrame, records: DataFrame, decrypt: Cipher = decrypt_stand_in) -> DataFrame:
    """The one clearing record of each message's original trace, time and card.

    Records that agree in all columns of ``ORIGINAL`` are one.  A message with
    none or several keeps NULL there; ``n_originals`` tells which.  Rows meet by
    trace and time and still carry the encrypted card; the clear numbers
    exist only while two rows are compared, so none is moved or stored.
    """
    m = messages.select(
        "path", "record_no", F.col("codraz_p25").alias("reason"), "oritra_p56", "oritim_p56",
        F.col("numtar_p02_raw").alias("card"), F.col("session_date").alias("card_date"))
    r = records.select(
        F.col("idetra_p11").alias("trace"), F.col("timloc_p12").alias("time"), "numtar_p02_raw", "session_date",
        F.lit(True).alias("found"), *[F.col(c).alias(name) for name, c in ORIGINAL.items()])
    same_card = decrypt(F.col("card"), F.col("card_date")) == decrypt(F.col("numtar_p02_raw"), F.col("session_date"))
    same = (F.col("oritra_p56") == F.col("trace")) & (F.col("oritim_p56") == F.col("time")) & F.coalesce(same_card, F.lit(False))
    message = ["path", "record_no", "reason"]
    matches = m.join(r, same, "left").select(*message, "found", *ORIGINAL).distinct()
    n = F.count("found")
    return matches.groupBy(*message).agg(
        n.alias("n_originals"), *[F.when(n == 1, F.first(c)).alias(c) for c in ORIGINAL])


def match_disputes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed dispute message with the clearing record it disputes, stored or just landed."""
    t = Tables(spark, tables_dir)
    columns = ["idetra_p11", "timloc_p12", "numtar_p02_raw", *ORIGINAL.values()]
    landed = decode_records_of(t, "EXMX").filter(~F.col("rejected"))
    records = t.clearing_txns.select(*columns).unionByName(landed.select(*columns))
    return link_disputes(decode_records_of(t, "ACCP"), records)
