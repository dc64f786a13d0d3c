"""Streaming jobs on landing files built here, on a processing-time trigger."""

from __future__ import annotations

from vitalis.sources.tables import CSV_LINES_SCHEMA, VITAL_RECORDS_SCHEMA
from vitalis.streaming import jobs
from vitalis.streaming.sources import line_stream, record_stream


def _land(spark, landing, rows, start):
    # Records made up for the test: numbers, dirt and a missing life expectancy.
    data = [(start + i, 1, "A", "2000", "R", "F", life, "900", None) for i, life in enumerate(rows)]
    spark.createDataFrame(data, VITAL_RECORDS_SCHEMA).write.mode("append").parquet(landing)


def test_running_counts_on_a_processing_time_trigger(spark, scratch):
    landing, output, ckpt = f"{scratch}/landing", f"{scratch}/counts", f"{scratch}/ckpt"
    _land(spark, landing, ["70.1", " 71 ", "n/a"], 0)
    query = jobs.start_row_counts(
        record_stream(spark, landing), output, ckpt, available_now=False, interval="1 second"
    )
    try:
        query.processAllAvailable()
        first = spark.read.parquet(output).first()
        assert (first["total_rows"], first["clean_rows"], first["dropped_rows"]) == (3, 2, 1)
        _land(spark, landing, ["NaN", None, "74,4", "68.0"], 100)
        query.processAllAvailable()
        later = spark.read.parquet(output).first()
        assert (later["total_rows"], later["clean_rows"], later["dropped_rows"]) == (7, 4, 3)
    finally:
        query.stop()


def test_cell_upsert_ignores_late_older_writes(spark, scratch):
    import datetime as dt

    from vitalis.operators import cells
    from vitalis.sources.tables import CORRECTIONS_SCHEMA
    from vitalis.streaming.sources import correction_stream

    rec_landing, cor_landing = f"{scratch}/records", f"{scratch}/corrections"
    table, ckpt = f"{scratch}/cells", f"{scratch}/ckpt"
    # Writes made up for the test: one cell, a record, then an old and a new correction.
    spark.createDataFrame(
        [(1, 1, "A", "2000", "R", "F", "72.0", "900.0", dt.datetime(2022, 1, 1))], VITAL_RECORDS_SCHEMA
    ).write.parquet(rec_landing)
    empty = spark.createDataFrame([], CORRECTIONS_SCHEMA)
    empty.write.parquet(cor_landing)

    def run():
        jobs.start_cell_upsert(
            record_stream(spark, rec_landing), correction_stream(spark, cor_landing), table, ckpt
        ).awaitTermination()

    run()
    assert [r["life_expectancy"] for r in cells.read_cells(spark, table).collect()] == [72.0]
    spark.createDataFrame(
        [(10, "A", 2000, "R", "F", 60.0, None, dt.datetime(2019, 1, 1), "late and older")],
        CORRECTIONS_SCHEMA,
    ).write.mode("append").parquet(cor_landing)
    run()
    row = cells.read_cells(spark, table).first()
    assert (row["life_expectancy"], row["death_rate"]) == (72.0, 900.0)
    spark.createDataFrame(
        [(11, "A", 2000, "R", "F", 75.0, None, dt.datetime(2023, 1, 1), "newer")], CORRECTIONS_SCHEMA
    ).write.mode("append").parquet(cor_landing)
    run()
    row = cells.read_cells(spark, table).first()
    assert (row["life_expectancy"], row["death_rate"]) == (75.0, 900.0)
    assert row["updated_at"] == dt.datetime(2023, 1, 1)


def test_delimited_lines_wait_for_their_header_across_restarts(spark, scratch):
    landing, output, ckpt = f"{scratch}/landing", f"{scratch}/rows", f"{scratch}/ckpt"
    # Lines made up for the test: file 1 sends its header last, file 2 first, file 3 never.
    deliveries = [
        [(1, 2, "R,2000"), (2, 1, "Year,Race"), (2, 2, "2001,S"), (3, 2, "2002,T")],
        [(1, 3, "R,2003"), (2, 3, "2004,S"), (2, 4, "")],
        [(1, 1, "Race,Year"), (2, 5, "2005,S")],
        [(1, 4, "R,2006")],
    ]
    for delivery in deliveries:
        spark.createDataFrame(delivery, CSV_LINES_SCHEMA).write.mode("append").parquet(landing)
        jobs.start_csv_ingest(line_stream(spark, landing), output, ckpt).awaitTermination()
    rows = jobs.read_csv_ingest(spark, output).select("file_id", "line_no", "year", "race").collect()
    assert sorted(map(tuple, rows)) == [
        (1, 2, "2000", "R"), (1, 3, "2003", "R"), (1, 4, "2006", "R"),
        (2, 2, "2001", "S"), (2, 3, "2004", "S"), (2, 5, "2005", "S"),
    ]
