"""Quality, delivery and ingest queries against their equivalent SQL."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from table_rows import data_dir, duck
from vitalis.plans import quality as Q


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_cell_estimate_is_within_five_percent(spark, folder):
    base = data_dir(folder)
    got = Q.approx_distinct_cells(spark, base).first()
    exact = duck(base).execute(
        "SELECT count(*) FROM (SELECT DISTINCT area_code, year, race, sex FROM vital_records)"
    ).fetchone()[0]
    rows = duck(base).execute("SELECT count(*) FROM vital_records").fetchone()[0]
    assert got["exact_rows"] == rows
    assert abs(got["cells"] - exact) <= 0.05 * exact


def test_late_arrivals_around_the_deadline(spark, scratch):
    import datetime as dt

    from vitalis.sources.tables import SUBMISSIONS_SCHEMA, VITAL_RECORDS_SCHEMA

    # Arrival times made up for the test, placed around each file's one-day deadline.
    t0 = dt.datetime(2020, 3, 1, 10, 17, 5, 123456)
    t1 = dt.datetime(2021, 7, 9, 23, 0, 0)
    day = dt.timedelta(days=1)
    us = dt.timedelta(microseconds=1)
    arrivals = {
        1: [t0 + dt.timedelta(hours=1), t0 + day - us, t0 + day, t0 + day + us, t0 + day + us,
            t0 + day + dt.timedelta(minutes=20), t0 + dt.timedelta(days=40)],
        2: [t1 + day, t1 + day + dt.timedelta(minutes=59, seconds=59)],
        3: [t1],
        9: [t1 + dt.timedelta(days=5)],
    }
    pairs = [(f, t) for f, times in arrivals.items() for t in times]
    records = [(i, f, "A", "2000", "R", "F", "70", "900", t) for i, (f, t) in enumerate(pairs)]
    files = [(1, "A", "a.csv", "row_batch", 1, t0, 7, "h"), (2, "A", "b.csv", "row_batch", 1, t1, 2, "h"),
             (3, "A", "c.csv", "row_batch", 1, t1, 1, "h")]
    base = f"{scratch}/tables"
    spark.createDataFrame(records, VITAL_RECORDS_SCHEMA).write.parquet(f"{base}/vital_records.parquet")
    spark.createDataFrame(files, SUBMISSIONS_SCHEMA).write.parquet(f"{base}/submissions.parquet")
    got = {r["file_id"]: (r["late_rows"], r["max_delay_hours"]) for r in Q.late_arrivals(spark, base).collect()}
    want = {}
    starts = {f[0]: f[5] for f in files}
    for f, times in arrivals.items():
        if f not in starts:
            continue
        delays = [(t - starts[f]) / dt.timedelta(hours=1) for t in times if t - starts[f] > day]
        if delays:
            want[f] = (len(delays), max(delays))
    assert got.keys() == want.keys() == {1, 2}
    for f in want:
        assert got[f][0] == want[f][0]
        assert math.isclose(got[f][1], want[f][1], rel_tol=1e-12)
