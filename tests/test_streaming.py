"""Each stream's final result equals the batch job over the same tables."""

from clearwell.plans import ingest, ledger
from clearwell.streaming import batch_state, loads_stream, slot_verification
from tests.helpers import data_dir, rows_of_spark


def test_stream_loads_equals_batch_ingest(spark):
    folder = data_dir("sf0.001")
    streamed = loads_stream.stream_loads(spark, folder)
    batch = ingest.ingest_landed_files(spark, folder).drop("format")
    assert rows_of_spark(streamed) == rows_of_spark(batch)


def test_stream_verification_equals_batch(spark):
    folder = data_dir("sf0.001")
    assert rows_of_spark(slot_verification.stream_slot_verification(spark, folder)) == rows_of_spark(
        ledger.verify_loads(spark, folder)
    )


def test_stream_restart_processes_nothing_twice(spark):
    from clearwell.session import work_area

    folder = data_dir("sf0.001")
    root = work_area(spark, "restart-test")
    loads_stream.start(spark, folder, root)
    first = rows_of_spark(loads_stream.final_outcomes(spark, root))
    loads_stream.start(spark, folder, root)  # same checkpoint: nothing new arrives
    assert rows_of_spark(loads_stream.final_outcomes(spark, root)) == first


def test_landing_folder_stream_loads_new_files_once(spark):
    import os
    import tempfile

    from clearwell.session import work_area
    from clearwell.sources.landing import latest_listing
    from clearwell.sources.tables import Tables

    t = Tables(spark, data_dir("sf0.001"))
    files = latest_listing(t.landed_files).orderBy("path").collect()
    folder = tempfile.mkdtemp(prefix="clearwell-landing-stream-")
    root = work_area(spark, "folder-stream")

    def land(batch):
        for f in batch:
            with open(os.path.join(folder, f.path.rsplit("/", 1)[-1]), "wb") as out:
                out.write(bytes(f.content))

    half = len(files) // 2
    land(files[:half])
    loads_stream.start_from_folder(spark, folder, t.load_ledger, root)
    land(files[half:])
    loads_stream.start_from_folder(spark, folder, t.load_ledger, root)
    done = loads_stream.final_outcomes(spark, root).collect()
    non_empty = [f for f in files if len(f.content) > 0]
    assert sorted(r.path.rsplit("/", 1)[-1] for r in done) == sorted(f.path.rsplit("/", 1)[-1] for f in non_empty)


def test_a_late_slot_replays_only_its_keys(spark):
    import datetime as dt

    from clearwell.session import work_area
    from clearwell.streaming.common import read_batches
    from tests.rows import txns

    day = lambda n: dt.date(2025, 3, n)
    loads = spark.createDataFrame(
        [(n, day(n), "MX9898", "10", "F") for n in range(1, 8)], "load_id long, session_date date, file_code string, process_hour string, status string")
    seen = lambda merchant, *days: batch_state.events_of(
        txns(spark, [{"load_id": n, "session_date": day(n), "ideest_p42": merchant, "numgui_p48": "000010000000"} for n in days]), "txn")
    root = work_area(spark, "keyed-batches")
    handle = batch_state.batch_handler(spark, root)
    handle(batch_state.events_of(loads, "load").unionByName(seen("M1", 3, 5)).unionByName(seen("M2", 3)), 0)
    handle(seen("M1", 1), 1)
    opened = lambda rows: sorted((r.merchant, r.session_date.day) for r in rows.collect())
    assert opened(batch_state.current_batches(spark, root)) == [("M1", 1), ("M1", 5), ("M2", 3)]
    second = read_batches(spark, f"{root}/state", batch_state.BATCH_SCHEMA).filter("batch_id = 1")
    assert opened(second) == [("M1", 1), ("M1", 5)]


def test_a_state_without_rows_is_the_latest(spark, tmp_path):
    from clearwell.streaming.common import latest_state, write_batch_partition

    path = str(tmp_path / "alerts")
    assert latest_state(spark, path, "x long") is None
    write_batch_partition(spark.range(3).toDF("x"), path, 0)
    assert latest_state(spark, path, "x long").count() == 3
    write_batch_partition(spark.range(0).toDF("x"), path, 1)
    assert latest_state(spark, path, "x long").count() == 0
