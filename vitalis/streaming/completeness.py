"""Reports each delivered file once: complete when its declared rows are there, overdue when time runs out."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

#: How long after its arrival a file's records are waited for, in microseconds.
PATIENCE = 365 * 24 * 3600 * 10**6
#: How far the streams may be out of order; also keeps rows of the same instant together.
LATENESS = "1 hour"

#: What is remembered of a file: whether it was settled (or declares nothing), its
#: arrival and declared rows, the records counted so far, and, as long as the file
#: itself hasn't arrived, the arrival times of its records. Records that may still be
#: repeated are known by id and time; older repeats are late rows, which Spark drops.
STATE = "settled boolean, arrived long, declared long, counted long, early array<long>, known array<long>, known_at array<long>"
NOTHING = (False, None, None, 0, [], [], [])
SETTLED = (True, None, None, 0, [], [], [])
#: Stands for a missing record id, so that ids stay whole numbers in pandas.
NO_ID = -(2**63)
REPORT = "file_id long, status string, settled_at long, missing_rows long"


def _wait_until(state: GroupState, micros: int) -> bool:
    """Set the timer for just after ``micros``; false when that time has passed."""
    millis = micros // 1000 + 1
    if millis <= state.getCurrentWatermarkMs():
        return False
    state.setTimeoutTimestamp(millis)
    return True


def settle(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Count a file's new records; put out its report when it is complete or its time is up."""
    settled, arrived, declared, counted, early, known, known_at = state.get if state.exists else NOTHING

    def report(status: str, at: int, missing: int) -> pd.DataFrame:
        state.update(SETTLED)
        return pd.DataFrame([(key[0], status, at, missing)], columns=["file_id", "status", "settled_at", "missing_rows"])

    if state.hasTimedOut:
        if declared is None:
            state.remove()
        else:
            yield report("overdue", arrived + PATIENCE, declared - counted)
        return
    rows = pd.concat(list(frames))
    if settled or key[0] is None or pd.isna(key[0]):
        return
    files, records = rows[rows["is_file"]], rows[~rows["is_file"]]
    before = set(zip(known, known_at))
    new = set(zip(records["record"].tolist(), records["at"].tolist())) - before
    times = sorted([*early, *(at for _, at in new)])
    repeatable = [x for x in before | new if x[1] > 1000 * state.getCurrentWatermarkMs()]
    remembered = [x[0] for x in repeatable], [x[1] for x in repeatable]
    if len(files):
        if pd.isna(files["declared"].iloc[0]):
            state.update(SETTLED)
            return
        arrived, declared = int(files["at"].iloc[0]), int(files["declared"].iloc[0])
    if declared is None:
        if times and _wait_until(state, times[0] + PATIENCE):
            state.update((False, None, None, 0, times, *remembered))
        elif state.exists:
            state.remove()
        return
    times = [at for at in times if at <= arrived + PATIENCE]
    missing = declared - counted - len(times)
    if missing <= 0:
        last = times[declared - counted - 1] if declared > counted else arrived
        yield report("complete", max(arrived, last), 0)
    elif _wait_until(state, arrived + PATIENCE):
        state.update((False, arrived, declared, counted + len(times), [], *remembered))
    else:
        yield report("overdue", arrived + PATIENCE, missing)


def start_file_completeness(
    files: DataFrame, records: DataFrame, output: str, checkpoint: str, available_now: bool = True, interval: str = "1 minute"
) -> StreamingQuery:
    """Append one row per delivered file to ``output`` as soon as its fate is known.

    ``files`` and ``records`` are streams in order of ``received_at``. A file
    with declared rows is ``complete`` once that many of its records arrived
    within a year, and ``overdue`` otherwise; repeats of a record count once.
    Time is what the streams have reached, so on a quiet feed a row without a
    ``file_id`` in both of them moves it on.

    Kept per file are a few numbers, whatever its size. Only records that come
    before their file, or that may still be repeated, are remembered one by one.
    """
    at = F.unix_micros("received_at").alias("at")
    declared = F.when(F.col("file_format") == "row_batch", F.col("declared_rows")).alias("declared")
    record, none = F.coalesce("record_id", F.lit(NO_ID)).alias("record"), F.lit(None).cast("long").alias("declared")
    arrivals, counted = (stream.withWatermark("received_at", LATENESS) for stream in (files, records))
    arrivals = arrivals.select("file_id", "received_at", at, F.lit(NO_ID).alias("record"), declared, F.lit(True).alias("is_file"))
    counted = counted.select("file_id", "received_at", at, record, none, F.lit(False).alias("is_file"))
    reports = arrivals.union(counted).groupBy("file_id").applyInPandasWithState(
        settle, REPORT, STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    writer = reports.withColumn("settled_at", F.timestamp_micros("settled_at")).writeStream.format("parquet").outputMode("append")
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start(output)
