"""Landed files: feed resolution and cutting files into fixed-length records.

Files land as ``<feed><yyyyMMdd><HH>.DAT``.  The name gives the feed and the
slot; the feed catalogue gives the record format, the record length and the
target table.  Records are fixed length, so a file is cut by byte offsets,
never by line ends: encrypted card bytes may contain newline bytes.

The landing listing is read as a DataFrame of (path, modification_time,
length, content), the shape of Spark's ``binaryFile`` source, so the same
code serves a batch listing and a file stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearwell.catalogue import feed_catalogue

NAME_PATTERN = r"^([A-Za-z0-9]+)([0-9]{8})([0-9]{2})\.[Dd][Aa][Tt]$"


def file_name(path_col: str = "path"):
    return F.element_at(F.split(F.col(path_col), "/"), -1)


def name_parts() -> dict[str, Column]:
    """Feed code, session date and hour from a landed file's name; NULL where it has none."""
    name = file_name()
    return {
        "file_code": F.nullif(F.regexp_extract(name, NAME_PATTERN, 1), F.lit("")),
        "session_date": F.try_to_date(F.nullif(F.regexp_extract(name, NAME_PATTERN, 2), F.lit("")), "yyyyMMdd"),
        "process_hour": F.nullif(F.regexp_extract(name, NAME_PATTERN, 3), F.lit("")),
    }


def resolve_feeds(landed: DataFrame) -> DataFrame:
    """Feed, slot, format and target table of each landed file; ``known`` flag.

    One row per listing row.  Unknown feeds keep their name parts with NULL
    format and target.
    """
    parsed = landed.select("path", "modification_time").withColumns(name_parts())
    catalogue = F.broadcast(feed_catalogue(landed.sparkSession).drop("record_size"))
    joined = parsed.join(catalogue, "file_code", "left")
    return joined.select(
        "path", "modification_time", "file_code", "session_date", "process_hour", "format",
        "target_table", F.col("format").isNotNull().alias("known"),
    )


def latest_listing(landed: DataFrame) -> DataFrame:
    """One row per path: its latest listing (a path listed twice is one file).

    Only paths that are listed more than once need a choice, which is made on
    metadata alone (path, time, length).  Those few paths are broadcast to
    the listing, so file contents are read once and not shuffled.  Only a
    path listed twice with the same time and length (the same file) has its
    own rows shuffled to keep one of them.
    """
    from clearwell.operators.failures import broadcast_if_at_most

    listing = F.struct("modification_time", "length")
    several = landed.groupBy("path").agg(
        F.max(listing).alias("_latest"), F.count(F.lit(1)).alias("_n")
    ).filter(F.col("_n") > 1).select("path", "_latest")
    if several.isEmpty():
        return landed
    several = broadcast_if_at_most(several)
    chosen = landed.join(several, "path", "left").filter(
        F.col("_latest").isNull() | F.col("_latest").eqNullSafe(listing)
    ).drop("_latest")
    repeated = (
        landed.select("path", "modification_time", "length").join(several, "path", "inner")
        .filter(F.col("_latest").eqNullSafe(listing)).groupBy("path").count()
        .filter(F.col("count") > 1).select("path")
    )
    if repeated.isEmpty():
        return chosen
    repeated = broadcast_if_at_most(repeated)
    single = chosen.join(repeated, "path", "left_anti")
    twice = chosen.join(repeated, "path", "left_semi").dropDuplicates(["path"])
    return single.unionByName(twice)


def files_with_format(landed: DataFrame) -> DataFrame:
    """Latest listing of each path with feed, slot, format, target table and record size."""
    files = latest_listing(landed).withColumns(name_parts())
    # The catalogue is a literal of a few rows.
    catalogue = F.broadcast(feed_catalogue(landed.sparkSession))
    return files.join(catalogue, "file_code", "left").withColumn("known", F.col("format").isNotNull())


def read_fixed_records(landed: DataFrame) -> DataFrame:
    """One row per record of every known-feed file: (path, record_no, record, short, ...).

    Record k holds bytes (k-1)*size+1 .. k*size.  A trailing piece shorter
    than the record size is one more row with ``short`` true.  Feed, slot and
    format columns are carried along for the decoders.
    """
    files = files_with_format(landed).filter(F.col("record_size").isNotNull())
    size = F.col("record_size")
    n_pieces = F.ceil(F.octet_length("content") / size).cast("int")
    # Cut each file into an array of records first, so an exploded row holds
    # one record rather than a copy of the whole file.  A binary column is
    # copied whole each time it is read, so the cuts are made from a variable
    # that has read it once.
    def cut_all(content: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), n_pieces - 1), lambda k: F.substring(content, k * size + 1, size))

    pieces = F.when(n_pieces > 0, F.transform(F.array("content"), cut_all)[0]).otherwise(F.array().cast("array<binary>"))
    cut = files.select(
        "path", "file_code", "session_date", "process_hour", "format", "record_size",
        F.posexplode(pieces).alias("_k", "record"),
    )
    return cut.select(
        "path",
        (F.col("_k") + 1).cast("bigint").alias("record_no"),
        "record",
        (F.octet_length("record") < size).alias("short"),
        "file_code",
        "session_date",
        "process_hour",
        "format",
    )


def read_line_records(landed: DataFrame) -> DataFrame:
    """Records of newline-delimited files (the ACTC transaction layout).

    The file is decoded as Latin-1 (one byte per character), split at line
    ends, and each line turned back into its bytes, numbered from 1.  A
    trailing line end does not start an empty record.
    """
    text = F.decode(F.col("content"), "ISO-8859-1")
    lines = F.split(F.regexp_replace(text, "\n$", ""), "\n")
    exploded = latest_listing(landed).select(
        "path", F.posexplode(F.when(F.length(text) > 0, lines).otherwise(F.array())).alias("_k", "_line")
    )
    return exploded.select(
        "path",
        (F.col("_k") + 1).cast("bigint").alias("record_no"),
        F.encode(F.col("_line"), "ISO-8859-1").alias("record"),
        F.lit(False).alias("short"),
    )
