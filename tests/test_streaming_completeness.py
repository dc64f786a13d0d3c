"""Files reported once as streams move on: complete, overdue, or never declared."""

from __future__ import annotations

import datetime as dt

from vitalis.sources.tables import SUBMISSIONS_SCHEMA, VITAL_RECORDS_SCHEMA
from vitalis.streaming.completeness import start_file_completeness
from vitalis.streaming.sources import record_stream, submission_stream


def _day(n):
    return dt.datetime(2020, 1, 1) + dt.timedelta(days=n)


def test_each_file_is_reported_as_soon_as_its_fate_is_known(spark, scratch):
    def step(files, records):
        """Land files (id, day, declared rows, format) and records (id, file, day), made up for the test; new reports."""
        rows = [(i, "A", "f", form, 1, _day(day), n, "h") for i, day, n, form in files]
        spark.createDataFrame(rows, SUBMISSIONS_SCHEMA).write.mode("append").parquet(f"{scratch}/files")
        rows = [(i, file, "A", *[None] * 5, _day(day)) for i, file, day in records]
        spark.createDataFrame(rows, VITAL_RECORDS_SCHEMA).write.mode("append").parquet(f"{scratch}/records")
        before = set(spark.read.parquet(f"{scratch}/reports").collect()) if files and files[0][0] != 1 else set()
        streams = submission_stream(spark, f"{scratch}/files"), record_stream(spark, f"{scratch}/records")
        start_file_completeness(*streams, f"{scratch}/reports", f"{scratch}/checkpoint").awaitTermination()
        return {tuple(r) for r in set(spark.read.parquet(f"{scratch}/reports").collect()) - before}

    batch = "row_batch"
    files = [(1, 0, 2, batch), (2, 0, 3, batch), (3, 1, 1, "delimited_text"), (4, 1, None, batch), (5, 1, 0, batch)]
    assert step(files, [(10, 1, 0), (10, 1, 0), (11, 2, 1), (12, 6, 1), (13, 6, 2), (14, 3, 2), (15, 99, 2)]) == {(5, "complete", _day(1), 0)}
    assert step([(6, 3, 2, batch), (7, 3, 3, batch)], [(16, 1, 4), (17, 1, 5), (18, 2, 5), (19, 7, 6)]) == {
        (1, "complete", _day(4), 0), (6, "complete", _day(3), 0),
    }
    assert step([(None, 366, None, None)], [(20, 2, 365), (21, 7, 366), (22, 1, 366), (None, None, 366)]) == {(2, "complete", _day(365), 0)}
    assert step([(None, 900, None, None)], [(None, None, 900)]) == {(7, "overdue", _day(368), 1)}
    assert step([(None, 2000, None, None)], [(23, 7, 901), (None, None, 2000)]) == set()


def test_repeats_in_later_batches_count_once_without_a_state_row_per_record(spark, scratch):
    """Files and records made up for the test."""
    rows = [(1, "A", "f", "row_batch", 1, _day(0), 41, "h")]
    spark.createDataFrame(rows, SUBMISSIONS_SCHEMA).write.parquet(f"{scratch}/files")
    for last in (40, 40, 41):
        rows = [(i, 1, "A", *[None] * 5, _day(0) + dt.timedelta(minutes=1)) for i in range(last)]
        spark.createDataFrame(rows, VITAL_RECORDS_SCHEMA).write.mode("append").parquet(f"{scratch}/records")
        streams = submission_stream(spark, f"{scratch}/files"), record_stream(spark, f"{scratch}/records")
        query = start_file_completeness(*streams, f"{scratch}/reports", f"{scratch}/checkpoint")
        query.awaitTermination()
        assert max(sum(o.numRowsTotal for o in p.stateOperators) for p in query.recentProgress) == 1
        reports = [tuple(r) for r in spark.read.schema("file_id long, status string, missing_rows long").parquet(f"{scratch}/reports").collect()]
        assert reports == ([(1, "complete", 0)] if last == 41 else [])
