"""Triage of waiting files, against SQL and on small files with odd contents."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest

from table_rows import assert_same_rows, data_dir, duck
from vitalis.plans.inbox import inbox_triage, of_waiting_size, triage_files
from vitalis.plans.inbox_sql import INBOX_TRIAGE_SQL
from vitalis.sources.tables import CSV_LINES_SCHEMA, INBOX_FILES_SCHEMA


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_triage_matches_equivalent_sql(spark, folder):
    expected = duck(data_dir(folder)).execute(INBOX_TRIAGE_SQL).fetchall()
    assert_same_rows(inbox_triage(spark, data_dir(folder)).collect(), expected)


def test_each_status_and_the_original_of_a_redelivery(spark):
    # Files made up for the test: id, revision, day of arrival, lines, whether the checksum is right (None: not sent).
    header = "Year,Race"
    files = [
        (1, 1, 5, [header, "2000,R"], True),
        (2, 1, 4, [header, "2000,R"], False),
        (3, 2, 6, [header, "2000,R"], None),
        (4, 2, 1, [header, "2001,R"], True),
        (5, 1, 1, [header, "2000,r"], True),
        (6, 1, 2, [], True),
        (7, 1, 2, [], None),
        (8, 3, 1, [header, "1999,É", ""], True),
        (9, 1, 1, [header, "1999,É"], True),
    ]

    def checksum(lines, right):
        digest = hashlib.md5("\n".join(lines).encode()).hexdigest().upper()
        return None if right is None else digest if right else "0" * 32

    inbox = [(i, "A", "a.csv", rev, dt.datetime(2024, 1, day), checksum(lines, right)) for i, rev, day, lines, right in files]
    lines = [(i, n, line) for i, _, _, texts, _ in files for n, line in enumerate(texts, 1)][::-1]
    loaded = [(f, n, line) for f in (90, 80) for n, line in enumerate([header, "1999,É", ""], 1)]
    got = triage_files(
        spark.createDataFrame(inbox, INBOX_FILES_SCHEMA),
        spark.createDataFrame(lines, CSV_LINES_SCHEMA),
        spark.createDataFrame(loaded, CSV_LINES_SCHEMA),
    )
    assert sorted(map(tuple, got.collect())) == [
        (1, "new", None), (2, "damaged", None), (3, "redelivery", 1), (4, "revision", None), (5, "new", None),
        (6, "new", None), (7, "redelivery", 6), (8, "redelivery", 80), (9, "new", None),
    ]


def test_only_loaded_files_as_long_as_a_waiting_one_are_hashed(spark):
    schema = "file_id bigint, line_no int, line string"
    files = spark.createDataFrame([(1,), (2,)], "file_id bigint")
    waiting = spark.createDataFrame([(1, 1, "ab"), (1, 2, "é")], schema)  # five bytes; file 2 is empty
    loaded = [(10, 1, "abcde"), (11, 1, "abcd"), (12, 1, ""), (13, 1, None), (13, 2, None), (14, 1, "a"), (14, 2, "b"), (14, 3, "c")]
    kept = of_waiting_size(files, waiting, spark.createDataFrame(loaded, schema))
    assert {r.file_id for r in kept.collect()} == {10, 12, 14}
