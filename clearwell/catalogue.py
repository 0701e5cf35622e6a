"""Reference data that the jobs need as values: feeds, formats and job scope.

These are the back office's own codes.  They are stated once, here, and turned
into small DataFrames where a job joins against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Feed catalogue: feed code -> record format.
FEED_FORMATS = {
    "MX8998": "EXMX",
    "MX9898": "EXMX",
    "MX9998": "EXMX",
    "MX9799": "EXMX",
    "MX0105": "EXMX",
    "MX0000": "EXMX",
    "EX8010": "EXMX",
    "EX0105": "EXMX",
    "EX9001": "EXMX",
    "COPAM0105": "ACCP",
    "COPAE8010": "ACCP",
    "EMV001": "OTRO",
    "AX1644": "AX01",
    "AX1520": "AX02",
}

# Record length in bytes of each format, including the final newline byte.
RECORD_SIZES = {"EXMX": 1025, "ACCP": 1025, "OTRO": 377, "AX01": 101, "AX02": 101}

# Table each format loads into.
FORMAT_TABLES = {
    "EXMX": "clearing_txns",
    "ACCP": "accp_messages",
    "OTRO": "chip_records",
    "AX01": "terminal_admin",
    "AX02": "batch_close_msgs",
}

# Acquirer ids (characters 3-6 of ideadq_p32) and their acquirer codes.
ACQUIRER_CODES = {"0105": "BM", "0108": "BP"}

# Message types (MTI) the jobs select: set M for MX feeds, set X for EX feeds.
MTI_SET_M = (1244, 1442, 1444)
MTI_SET_X = (1240, 1442, 1440)

JOBS = ("decrypt", "accounts", "interchange", "loyalty", "device", "open_batches")

# Job scope: (job, feed, lot, MTI set, touched).  A feed that a job selects
# but has no rule for is listed with touched False: its loads are picked but
# none of its rows change.  lot is inlote_p29 for interchange.
_M = "M"
_X = "X"
JOB_SCOPE = [
    ("accounts", "MX8998", None, _M, True),
    ("accounts", "MX8999", None, _M, True),
    ("accounts", "MX9798", None, _M, True),
    ("accounts", "MX9998", None, _M, True),
    ("accounts", "MX9999", None, _M, True),
    ("accounts", "MX9898", None, _M, True),
    ("accounts", "MX9899", None, _M, True),
    ("accounts", "MX9799", None, _M, True),
    ("interchange", "MX9898", "316", None, True),
    ("interchange", "MX9899", "316", None, True),
    ("interchange", "MX0105", "316", None, True),
    ("interchange", "MX0108", "316", None, True),
    ("interchange", "EX8010", "516", None, True),
    ("interchange", "EX9010", None, None, False),
    ("loyalty", "MX8998", None, _M, True),
    ("loyalty", "MX8999", None, _M, True),
    ("loyalty", "MX9798", None, _M, True),
    ("loyalty", "MX9998", None, _M, True),
    ("loyalty", "MX9999", None, _M, True),
    ("loyalty", "MX9898", None, _M, True),
    ("loyalty", "MX9899", None, _M, True),
    ("loyalty", "MX9799", None, _M, True),
    ("loyalty", "EX8010", None, _X, True),
    ("loyalty", "EX0105", None, _X, True),
    ("loyalty", "EX0108", None, _X, True),
    ("loyalty", "EX8001", None, _X, True),
    ("loyalty", "EX9010", None, None, False),
    ("loyalty", "EX9001", None, None, False),
    ("device", "MX8998", None, None, True),
    ("device", "MX8999", None, None, True),
    ("device", "MX9798", None, None, True),
    ("device", "MX9998", None, None, True),
    ("device", "MX9999", None, None, True),
    ("device", "MX9898", None, None, True),
    ("device", "MX9899", None, None, True),
    ("device", "MX9799", None, None, True),
    ("device", "MX0105", None, None, True),
    ("device", "MX0108", None, None, True),
    ("device", "MX0000", None, None, True),
    ("device", "MX1144", None, None, True),
    ("device", "MX8000", None, None, True),
    ("open_batches", "MX8998", None, _M, True),
    ("open_batches", "MX8999", None, _M, True),
    ("open_batches", "MX9798", None, _M, True),
    ("open_batches", "MX9998", None, _M, True),
    ("open_batches", "MX9999", None, _M, True),
    ("open_batches", "MX9898", None, _M, True),
    ("open_batches", "MX9899", None, _M, True),
    ("open_batches", "MX9799", None, None, False),
]

# Feeds whose card numbers are decrypted: every MX, EX and dispute (COPA) feed.
DECRYPT_FEED_PREFIXES = ("MX", "EX", "COPA", "ICOPA")

# Jobs that only process finished loads; batch opening takes loads in any status.
JOBS_ANY_STATUS = ("open_batches",)

SCOPE_SCHEMA = T.StructType(
    [
        T.StructField("job", T.StringType(), False),
        T.StructField("file_code", T.StringType(), False),
        T.StructField("lot", T.StringType(), True),
        T.StructField("mti_set", T.ArrayType(T.IntegerType()), True),
        T.StructField("touched", T.BooleanType(), False),
    ]
)


def _mti_values(tag: str | None):
    if tag == _M:
        return list(MTI_SET_M)
    if tag == _X:
        return list(MTI_SET_X)
    return None


def job_scope_rows(job: str) -> list[tuple]:
    return [
        (j, feed, lot, _mti_values(tag), touched)
        for (j, feed, lot, tag, touched) in JOB_SCOPE
        if j == job
    ]


def job_scope(spark: SparkSession, job: str) -> DataFrame:
    """Scope of one job as a small DataFrame (at most a few dozen rows)."""
    if job not in JOBS:
        raise ValueError(f"unknown job {job!r}; expected one of {JOBS}")
    if job == "decrypt":
        raise ValueError("decrypt scope is a feed-prefix rule, see decrypt_feed")
    return spark.createDataFrame(job_scope_rows(job), SCOPE_SCHEMA)


def feed_catalogue(spark: SparkSession) -> DataFrame:
    rows = [
        (feed, fmt, FORMAT_TABLES[fmt], RECORD_SIZES[fmt])
        for feed, fmt in sorted(FEED_FORMATS.items())
    ]
    return spark.createDataFrame(
        rows, "file_code string, format string, target_table string, record_size int"
    )
