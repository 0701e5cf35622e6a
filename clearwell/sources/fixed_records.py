"""Reading a landing folder as fixed-length records, in parallel byte ranges.

``spark.read.format("binaryFile")`` holds a whole file in one row (at most
2 GiB) and one task.  Clearing files have fixed-length records, so a file
can instead be split into record-aligned byte ranges and read by many tasks
at once; each range yields Arrow batches of records without any per-record
Python object.  The record number comes from the byte offset, so every
range numbers its records exactly as a whole-file read would.

Usage::

    register(spark)
    records = (spark.read.format("clearwell_fixed_records")
               .option("path", "/landing/incoming").load())

Each file's record size comes from its feed in the catalogue; files of
unknown feeds yield no records.  Files are opened with ``pyarrow.fs``, so
local paths and any file system pyarrow supports (HDFS, S3, GCS) work.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from clearwell.catalogue import FEED_FORMATS, RECORD_SIZES

SOURCE_NAME = "clearwell_fixed_records"
RECORD_SCHEMA = "path string, record_no bigint, record binary, short boolean"
NAME_PATTERN = re.compile(r"^([A-Za-z0-9]+)([0-9]{8})([0-9]{2})\.[Dd][Aa][Tt]$")
DEFAULT_RANGE_BYTES = 64 * 1024 * 1024


def record_size_of(path: str) -> int | None:
    """Record size of a landed file from its feed code, or None for an unknown feed."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    match = NAME_PATTERN.match(name)
    if not match or match.group(1) not in FEED_FORMATS:
        return None
    return RECORD_SIZES[FEED_FORMATS[match.group(1)]]


@dataclass
class ByteRange(InputPartition):
    path: str
    start: int
    end: int
    record_size: int


def plan_ranges(files: list[tuple[str, int]], range_bytes: int) -> list[ByteRange]:
    """Record-aligned byte ranges covering every known-feed file."""
    ranges = []
    for path, size in sorted(files):
        record_size = record_size_of(path)
        if record_size is None or size == 0:
            continue
        step = max(record_size, (range_bytes // record_size) * record_size)
        for start in range(0, size, step):
            ranges.append(ByteRange(path, start, min(size, start + step), record_size))
    return ranges


def _filesystem(path: str):
    from pyarrow import fs

    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


def list_files(folder: str, with_times: bool = False) -> list[tuple]:
    """(path, size[, modification time]) of every file under ``folder``."""
    from pyarrow import fs

    filesystem, root = _filesystem(folder)
    infos = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
    prefix = folder[: len(folder) - len(root)] if "://" in folder else ""
    files = [i for i in infos if i.type == fs.FileType.File]
    if with_times:
        return [(prefix + i.path, i.size, i.mtime) for i in files]
    return [(prefix + i.path, i.size) for i in files]


class FixedRecordReader(DataSourceReader):
    def __init__(self, options):
        self.folder = options["path"]
        self.range_bytes = int(options.get("rangeBytes", DEFAULT_RANGE_BYTES))

    def partitions(self):
        ranges = plan_ranges(list_files(self.folder), self.range_bytes)
        return ranges or [ByteRange("", 0, 0, 1)]

    def read(self, partition: ByteRange):
        import pyarrow as pa

        if not partition.path:
            return
        filesystem, path = _filesystem(partition.path)
        size = partition.record_size
        with filesystem.open_input_file(path) as handle:
            data = handle.read_at(partition.end - partition.start, partition.start)
        n_full = len(data) // size
        first_no = partition.start // size + 1
        full = pa.FixedSizeBinaryArray.from_buffers(
            pa.binary(size), n_full, [None, pa.py_buffer(data[: n_full * size])]
        ).cast(pa.binary())
        records = [full]
        shorts = [pa.repeat(False, n_full)] if n_full else []
        if len(data) % size:
            records.append(pa.array([data[n_full * size:]], pa.binary()))
            shorts.append(pa.array([True]))
        n = n_full + (1 if len(data) % size else 0)
        if n == 0:
            return
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([partition.path] * n, pa.string()),
                pa.array(range(first_no, first_no + n), pa.int64()),
                pa.concat_arrays(records),
                pa.concat_arrays(shorts) if shorts else pa.array([], pa.bool_()),
            ],
            names=["path", "record_no", "record", "short"],
        )


class FixedRecordSource(DataSource):
    """Fixed-length records of every landed file under a folder."""

    @classmethod
    def name(cls):
        return SOURCE_NAME

    def schema(self):
        return RECORD_SCHEMA

    def reader(self, schema):
        return FixedRecordReader(self.options)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(FixedRecordSource)


def read_landing_records(spark: SparkSession, folder: str, range_bytes: int = DEFAULT_RANGE_BYTES) -> DataFrame:
    """(path, record_no, record, short) of every known-feed file under ``folder``."""
    register(spark)
    return (
        spark.read.format(SOURCE_NAME)
        .option("path", folder)
        .option("rangeBytes", str(range_bytes))
        .load()
    )


def read_landing_listing(spark: SparkSession, folder: str) -> DataFrame:
    """The landing folder's listing: (path, modification_time, length), no contents.

    Like Spark's own file listing this is metadata gathered on the driver,
    one row per file, and it keeps empty files (which file scans skip).
    """
    rows = [(p, t, n) for p, n, t in list_files(folder, with_times=True)]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint")
