"""Structured Streaming jobs over landing folders of delivered records, lines and corrections.

Every job keeps its progress (consumed files, aggregation state) in a
checkpoint folder, so a stopped job restarts where it left off. Outputs are
exactly-once: appends go through Spark's file sink, whose log commits each
micro-batch once; snapshots and merges run in ``foreachBatch`` with writes
that are idempotent per batch (overwrite of a snapshot, a per-batch folder,
or the idempotent cell merge), so replaying a batch after a failure changes
nothing.

No watermark is set: statistics group by year or category, not by time, so
a row arriving 400 days late still updates its group, and the state holds one
entry per group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from vitalis.functions import is_number, narrow_float
from vitalis.operators import cells
from vitalis.operators.clean import clean_vital_records
from vitalis.operators.joins import lookup_join
from vitalis.plans.ingest import correction_writes, record_writes
from vitalis.session import stored
from vitalis.sources.csv_text import parse_delimited_lines


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def _snapshot(path: str, finish: Callable[[DataFrame], DataFrame]):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            finish(batch).write.mode("overwrite").parquet(path)
        finally:
            batch.unpersist()

    return write


def _start_snapshot(
    aggregated: DataFrame,
    output: str,
    checkpoint: str,
    finish: Callable[[DataFrame], DataFrame],
    available_now: bool,
    interval: str,
) -> StreamingQuery:
    writer = (
        aggregated.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_snapshot(output, finish))
    )
    return _trigger(writer, available_now, interval).start()


def start_clean_ingest(
    records: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Append cleaned records to the table at ``output`` as they arrive; repeats and late rows kept."""
    writer = (
        clean_vital_records(records)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, interval).start(output)


def start_row_counts(
    records: DataFrame, output: str, checkpoint: str, available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep the raw and clean record counts current in a one-row table at ``output``."""
    counted = records.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(is_number("life_expectancy")).alias("clean_rows"),
    )

    def finish(df: DataFrame) -> DataFrame:
        return df.select(
            "total_rows", "clean_rows", (F.col("total_rows") - F.col("clean_rows")).alias("dropped_rows")
        )

    return _start_snapshot(counted, output, checkpoint, finish, available_now, interval)


def start_yearly_means(
    records: DataFrame, output: str, checkpoint: str, available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep the yearly mean death rate and life expectancy current at ``output``."""
    clean = clean_vital_records(records)
    yearly = clean.groupBy("year").agg(
        F.avg(F.col("death_rate").cast("double")).alias("mean_rate"),
        F.avg(F.col("life_expectancy").cast("double")).alias("mean_life"),
    )

    def finish(df: DataFrame) -> DataFrame:
        return df.select(
            "year", narrow_float("mean_rate").alias("mean_rate"), narrow_float("mean_life").alias("mean_life")
        )

    return _start_snapshot(yearly, output, checkpoint, finish, available_now, interval)


def start_group_means(
    records: DataFrame, output: str, checkpoint: str, available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep rows, mean life expectancy and mean death rate per race and sex current at ``output``."""
    clean = clean_vital_records(records)
    groups = clean.groupBy("race", "sex").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.col("life_expectancy").cast("double")).alias("mean_life"),
        F.avg(F.col("death_rate").cast("double")).alias("mean_rate"),
    )
    return _start_snapshot(groups, output, checkpoint, lambda df: df, available_now, interval)


def _through(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The rows that all micro-batches so far have written to ``folder``."""
    return spark.read.schema(schema).parquet(folder).select(schema.names)


def start_csv_ingest(
    lines: DataFrame, output: str, checkpoint: str, available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Parse the lines of delimited files as they arrive, each with its file's header, into ``output``.

    A file may be spread over any number of micro-batches. Headers are kept in
    ``output/headers``, and lines that come before their header wait in
    ``output/waiting``. Every micro-batch writes folders named after itself and
    reads only those of earlier ones, so a replayed batch replaces its own output.
    """
    schema = lines.schema

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def put(rows: DataFrame, part: str) -> None:
            rows.write.mode("overwrite").parquet(f"{output}/{part}/batch={batch_id}")

        batch.persist()
        try:
            put(batch.where("line_no = 1"), "headers")
            data = batch.where("line_no > 1")
            if batch_id:
                data = data.unionByName(spark.read.schema(schema).parquet(f"{output}/waiting/batch={batch_id - 1}"))
            files = data.select("file_id").distinct()
            headers = stored(_through(spark, f"{output}/headers", schema).join(files, "file_id", "left_semi"), "csv-headers")
            missing = stored(files.join(headers, "file_id", "left_anti"), "files-without-header")
            put(lookup_join(data, missing, ["file_id"], "inner"), "waiting")
            known = lookup_join(data, headers.select("file_id").distinct(), ["file_id"], "inner")
            put(parse_delimited_lines(headers.unionByName(known)), "rows")
        finally:
            batch.unpersist()

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, available_now, interval).start()


def read_csv_ingest(spark: SparkSession, output: str) -> DataFrame:
    """All rows ingested so far by :func:`start_csv_ingest`."""
    return spark.read.parquet(f"{output}/rows").drop("batch")


def start_cell_upsert(
    records: DataFrame,
    corrections: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Merge arriving records and corrections into the cell table at ``table``.

    Each write carries its own time, so a write that arrives after a later
    one never overrides it, and repeated input merges to the same cells. The
    folded writes of a micro-batch have a folder named after it, which a replay
    writes again; ``cells.read_cells`` merges them all.
    """
    incoming = record_writes(records).unionByName(correction_writes(corrections))

    def merge(batch: DataFrame, batch_id: int) -> None:
        cells.merge(batch).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    writer = incoming.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _trigger(writer, available_now, interval).start()
