"""Streaming settlement batches: opened and closed slot by slot as data arrives.

Transactions, batch-close messages and the load ledger are read as one stream
of events.  Each micro-batch logs its distinct events, finds the batch keys that they
bear on and replays those keys alone, over everything logged so far.  The new rows of
these keys are written under the micro-batch's id and stand in for the rows
that the keys had before, so other keys are left as they are.

The order of arrival doesn't matter: a late slot changes its own keys as
if it had come in time, a record whose load is registered later counts from then on,
and so do the events of a session when the next one starts and closes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwell.functions.text import chars
from clearwell.operators import batches as bt
from clearwell.operators import ledger as lg
from clearwell.operators.failures import broadcast_if_at_most
from clearwell.session import checkpoint_root, work_area
from clearwell.streaming.common import read_batches, run_available, table_stream, write_batch_partition

BATCH_SCHEMA = (
    "session_date date, close_date date, merchant string, terminal string, batch_no string, state string"
)
TXN_FIELDS = {"idemen_p00": "int", "numgui_p48": "string", "ideest_p42": "string", "ideter_p41": "string", "datref_p37": "string"}
CLOSE_FIELDS = {"numest_p42": "string", "numter_p41": "string", "numlote_cierre": "string"}
LOAD_FIELDS = {"file_code": "string", "process_hour": "string", "status": "string"}
EVENT_FIELDS = {"kind": "string", "load_id": "bigint", "session_date": "date"} | TXN_FIELDS | CLOSE_FIELDS | LOAD_FIELDS


def events_of(rows: DataFrame, kind: str) -> DataFrame:
    """Rows of a table as events: ``txn``, ``close`` or ``load``.

    Only the characters of a transaction's fields that a batch depends on are
    kept, so that equal events are one.
    """
    only = {"numgui_p48": F.concat(F.lit(" " * 4), chars("numgui_p48", 5)), "datref_p37": F.concat(F.lit(" " * 4), chars("datref_p37", 5, 3))}
    own = {"txn": TXN_FIELDS, "close": CLOSE_FIELDS, "load": LOAD_FIELDS}[kind]

    def field(name: str, of_type: str) -> Column:
        if name == "kind":
            return F.lit(kind)
        if name in own and name in only:
            return only[name]
        return F.col(name) if name in own or name in ("load_id", "session_date") else F.lit(None).cast(of_type)

    return rows.select(*[field(name, of_type).alias(name) for name, of_type in EVENT_FIELDS.items()])


def event_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    stream = lambda name, kind: events_of(table_stream(spark, tables_dir, name), kind)
    return stream("load_ledger", "load").unionByName(stream("clearing_txns", "txn")).unionByName(stream("batch_close_msgs", "close"))


def _ledger(events: DataFrame) -> DataFrame:
    """The loads as last reported, with the micro-batch that first did."""
    last = F.max_by(F.struct("session_date", *LOAD_FIELDS), "batch_id").alias("last")
    loads = events.filter(F.col("kind") == "load").groupBy("load_id").agg(last, F.min("batch_id").alias("since"))
    return loads.select("load_id", "last.*", "since")


def _period(ledger: DataFrame) -> tuple:
    return (None, None) if ledger.isEmpty() else lg.closed_period(ledger)


def batch_keys_in(events: DataFrame, ledger: DataFrame, period: tuple) -> tuple[DataFrame, DataFrame]:
    """Batch keys and close keys that the events of a period's sessions hold."""
    inside = F.col("session_date").between(*map(F.lit, period))
    events = events.drop(*LOAD_FIELDS)
    keys = bt.distinct_batch_keys(events.filter(F.col("kind") == "txn"), ledger.filter(inside))
    return keys, bt.slot_closes(events.filter((F.col("kind") == "close") & inside), ledger)


def batch_handler(spark: SparkSession, root: str):
    """Handler that keeps the batches of all keys up to date, see the module's docstring."""
    log_path, state_path = f"{root}/events", f"{root}/state"
    schema = ", ".join(f"{name} {of_type}" for name, of_type in EVENT_FIELDS.items())

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch.distinct(), log_path, batch_id)
        log = read_batches(spark, log_path, schema).filter(F.col("batch_id") <= batch_id)
        ledger = _ledger(log).checkpoint()
        period = _period(ledger)
        before = _period(_ledger(log.filter(F.col("batch_id") < batch_id)))
        if period[0] is None:
            return
        # Events count from when they, their load and the end of their session are known.
        registered = broadcast_if_at_most(ledger.filter(F.col("since") == batch_id).select("load_id", F.lit(True).alias("_new")))
        loads = broadcast_if_at_most(ledger.select("load_id", F.col("session_date").alias("_load_date")))
        day = F.when(F.col("kind") == "txn", F.col("_load_date")).otherwise(F.col("session_date"))
        closed_now = F.lit(True) if before[0] is None else ~day.between(*map(F.lit, before))
        news = log.join(registered, "load_id", "left").join(loads, "load_id", "left").filter(
            (F.col("batch_id") == batch_id) | F.col("_new") | closed_now)
        keys, closes = batch_keys_in(news, ledger, period)
        touched = keys.select(*bt.KEY).unionByName(closes.select(*bt.KEY)).distinct().checkpoint()

        keys, closes = batch_keys_in(log, ledger, period)
        mine = lambda rows: rows.alias("r").join(touched.alias("t"), _same_key("r", "t"), "left_semi")
        state = bt.replay_batches(mine(keys), mine(closes))
        write_batch_partition(state.select(*bt.BATCH_COLUMNS), state_path, batch_id)

    return handle


def _same_key(left: str, right: str) -> Column:
    merchant, terminal, number = (F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in bt.KEY)
    return merchant & terminal & number


def current_batches(spark: SparkSession, root: str) -> DataFrame:
    """The batch table as it stands: each key's rows from the last micro-batch that replayed it."""
    state = read_batches(spark, f"{root}/state", BATCH_SCHEMA)
    if state is None:
        return bt.empty_batches(spark)
    last = state.groupBy(*bt.KEY).agg(F.max("batch_id").alias("batch_id"))
    same = _same_key("s", "l") & (F.col("s.batch_id") == F.col("l.batch_id"))
    return state.alias("s").join(last.alias("l"), same, "left_semi").select(*bt.BATCH_COLUMNS)


def stream_batch_state(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Batch table after streaming the ledger, all transactions and all close messages.

    It holds the closed sessions.  A run with the same ``root`` goes on where the
    last one stopped.
    """
    checkpoint_root(spark)
    root = root or work_area(spark, "batch-stream")
    run_available(event_stream(spark, tables_dir), batch_handler(spark, root), f"{root}/checkpoint")
    return current_batches(spark, root)
