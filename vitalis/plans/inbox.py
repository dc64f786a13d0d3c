"""Triage of waiting files: what is damaged, already loaded, a revision or new."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalis.operators.joins import lookup_join
from vitalis.session import new_output_path, stored
from vitalis.sources.csv_text import parse_delimited_lines
from vitalis.sources.tables import csv_lines, inbox_files, inbox_lines


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of files whose lines arrive one after another, in order."""

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"file_id": [current], "md5": [md5.hexdigest()], "sha256": [sha.hexdigest()]})

    current = md5 = sha = None
    for batch in batches:
        for file_id, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            text = (line or "").encode()
            if file_id != current:
                if current is not None:
                    yield finished()
                current, md5, sha = file_id, hashlib.md5(), hashlib.sha256()
            else:
                text = b"\n" + text
            md5.update(text)
            sha.update(text)
    if current is not None:
        yield finished()


def content_digests(lines: DataFrame) -> DataFrame:
    """``md5`` and ``sha256`` of every file's text: its lines in order, joined by line feeds.

    Lines are sorted on disk if need be and hashed as they pass, so a file of
    any length takes no more memory than one batch of lines.
    """
    ordered = lines.where("file_id IS NOT NULL").repartition("file_id").sortWithinPartitions("file_id", "line_no")
    return ordered.select("file_id", "line").mapInArrow(_digest, "file_id bigint, md5 string, sha256 string")


def content_sizes(lines: DataFrame) -> DataFrame:
    """Bytes (``size``) of every file's text, line feeds between lines included."""
    return lines.groupBy("file_id").agg((F.sum(F.coalesce(F.octet_length("line"), F.lit(0)) + 1) - 1).alias("size"))


def of_waiting_size(files: DataFrame, lines: DataFrame, loaded_lines: DataFrame) -> DataFrame:
    """Lines of the loaded files that are as long as some waiting file; no other can have its content."""
    sizes = files.join(content_sizes(lines), "file_id", "left").select(F.coalesce("size", F.lit(0)).alias("size")).distinct()
    candidates = content_sizes(loaded_lines).join(sizes, "size", "left_semi").select("file_id")
    return lookup_join(loaded_lines, candidates, ["file_id"], "inner")


def triage_files(files: DataFrame, lines: DataFrame, loaded_lines: DataFrame) -> DataFrame:
    """Give every waiting file its status and, for a re-delivery, the file that had the content first.

    ``damaged``: the content doesn't match the sender's MD5 checksum.
    ``redelivery``: the same content was loaded before (``loaded_lines``), or an
    undamaged waiting file that came earlier has it. ``revision``: a later
    revision by its number. ``new``: all others. Contents are compared exactly,
    but only loaded files as long as a waiting one are read as a whole.
    """
    md5, sha = F.md5(F.lit("").cast("binary")), F.sha2(F.lit("").cast("binary"), 256)
    digested = files.join(content_digests(lines), "file_id", "left").select(
        "file_id",
        "revision",
        "received_at",
        F.coalesce("sha256", sha).alias("sha256"),
        F.coalesce(F.lower("checksum") != F.coalesce("md5", md5), F.lit(False)).alias("damaged"),
    )
    waiting = stored(digested, "inbox-digests")
    loaded = content_digests(of_waiting_size(files, lines, loaded_lines)).groupBy("sha256").agg(F.min("file_id").alias("loaded_id"))
    earliest = waiting.where("NOT damaged").groupBy("sha256").agg(
        F.min(F.struct("received_at", "file_id"))["file_id"].alias("earliest_id")
    )
    known = waiting.join(loaded, "sha256", "left").join(earliest, "sha256", "left")
    original = F.coalesce("loaded_id", F.when(F.col("earliest_id") != F.col("file_id"), F.col("earliest_id")))
    status = (
        F.when(F.col("damaged"), "damaged")
        .when(original.isNotNull(), "redelivery")
        .when(F.col("revision") > 1, "revision")
        .otherwise("new")
    )
    return known.select("file_id", status.alias("status"), F.when(~F.col("damaged"), original).alias("original_file_id"))


def inbox_triage(spark: SparkSession, base: str) -> DataFrame:
    """Sort the waiting files, ingest the new ones and revisions, and set damaged ones aside.

    Beside the returned ``verdicts``, the run's folder holds ``rows`` (the fields
    of new files and revisions) and ``quarantine`` (the lines of damaged files).
    """
    root = new_output_path(spark, "inbox_triage")
    lines = inbox_lines(spark, base)
    triage_files(inbox_files(spark, base), lines, csv_lines(spark, base)).write.parquet(f"{root}/verdicts")
    verdicts = spark.read.parquet(f"{root}/verdicts")

    def lines_of(*statuses: str) -> DataFrame:
        return lookup_join(lines, verdicts.where(F.col("status").isin(*statuses)).select("file_id"), ["file_id"], "inner")

    parse_delimited_lines(lines_of("new", "revision")).write.parquet(f"{root}/rows")
    lines_of("damaged").write.parquet(f"{root}/quarantine")
    return verdicts
