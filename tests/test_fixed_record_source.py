"""Reading a landing folder by record-aligned byte ranges gives the same records
as cutting whole files."""

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from clearwell.sources.fixed_records import plan_ranges, read_landing_listing, read_landing_records
from clearwell.sources.landing import latest_listing, read_fixed_records
from clearwell.sources.tables import Tables
from tests.helpers import data_dir


def _landing_folder(spark):
    files = latest_listing(Tables(spark, data_dir("sf0.001")).landed_files).collect()
    folder = tempfile.mkdtemp(prefix="clearwell-landing-")
    for f in files:
        with open(os.path.join(folder, f.path.rsplit("/", 1)[-1]), "wb") as out:
            out.write(bytes(f.content))
    return folder


def _by_name(rows):
    return Counter((r.path.rsplit("/", 1)[-1], r.record_no, bytes(r.record), r.short) for r in rows)


def test_byte_ranges_match_whole_file_cutting(spark):
    folder = _landing_folder(spark)
    whole = read_fixed_records(Tables(spark, data_dir("sf0.001")).landed_files).collect()
    ranged = read_landing_records(spark, folder, range_bytes=3000)
    assert ranged.rdd.getNumPartitions() > 1
    assert _by_name(ranged.collect()) == _by_name(whole)


def test_listing_keeps_every_file(spark):
    folder = _landing_folder(spark)
    listed = {r.path.rsplit("/", 1)[-1]: r.length for r in read_landing_listing(spark, folder).collect()}
    on_disk = {name: os.path.getsize(os.path.join(folder, name)) for name in os.listdir(folder)}
    assert listed == on_disk and 0 in listed.values()


def test_ranges_are_record_aligned():
    ranges = plan_ranges([("x/MX98982025032401.DAT", 1025 * 5 + 10), ("x/MX77772025032401.DAT", 500)], 2100)
    assert [(r.start, r.end) for r in ranges] == [(0, 2050), (2050, 4100), (4100, 5135)]
    assert all(r.start % 1025 == 0 for r in ranges)
