"""Test that WARC archives round-trip regardless of how they are split into byte ranges."""

import gzip
import random
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

from pantrylake.errors import UnmanagedDirectoryError
from pantrylake.llm import queries, sql
from pantrylake.llm.warc import read_warc, write_warc
from pantrylake.llm.warc_ranges import read_records_in_range
from tests.llm.support import generate_prose
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_sql,
    session_settings,
    create_dataframe,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"


def member(payload: bytes, level: int = 6) -> bytes:
    return gzip.compress(
        b"WARC/1.0\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(payload), payload),
        level,
    )


def read_in_ranges(archive: bytes, split_bytes: int) -> list[bytes]:
    reader = pa.BufferReader(archive)
    starts = range(0, len(archive), split_bytes)
    return [
        record.payload
        for start in starts
        for record in read_records_in_range(reader, start, start + split_bytes, "file")
    ]


def test_query_matches_reference_sql(spark, corpus_dir):
    assert_same_rows(
        queries.archived_pages(spark, corpus_dir),
        run_sql(sql.ARCHIVED_PAGES, corpus_dir),
    )


def test_round_trip_with_revisit_records_and_small_splits(spark, tmp_path):
    duplicate_html = "é" * 50
    short_html = "x" * 99
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x1f\x00"
    rows = [
        (3, "u3", duplicate_html),
        (2, "u2", duplicate_html),
        (2, "u2", duplicate_html),
        (None, "u", duplicate_html),
        (4, None, short_html),
    ]
    rows += [
        (5, "a\r\nPage-ID: 9", short_html),
        (6, "u6", warc_like_html),
        (7, "u7", None),
        (8, "u8", generate_prose(8, 30_000)),
    ]
    pages_df = create_dataframe(spark, rows, PAGES_SCHEMA).withColumns(
        {name: lit(1) for name in ("payload", "digest", "original")}
    )
    output_dir = str(tmp_path / "web 100%")
    date = datetime(2025, 3, 1, tzinfo=UTC)
    assert write_warc(pages_df, output_dir, date=date) == len(rows)

    records_df = read_warc(spark, output_dir, split_bytes=9000)
    expected = [
        (3, "u3", b"", 2),
        *[(2, "u2", duplicate_html.encode(), None)] * 2,
        (None, "u", b"", 2),
    ]
    expected += [
        (4, "about:blank", short_html.encode(), None),
        (5, "a%0D%0APage-ID: 9", short_html.encode(), None),
    ]
    expected += [
        (page_id, url, (html or "").encode(), None) for page_id, url, html in rows[6:]
    ]
    assert_same_rows(
        records_df.select("page_id", "url", "payload", "refers_to"), expected
    )

    headers = {
        row[0]: row[1:]
        for row in collect_rows(
            records_df.select("page_id", "record_id", "warc_headers", "date")
        )
    }
    assert (
        f"WARC-Refers-To: {headers[2][0]}\r\n" in headers[3][1]
        and headers[3][2] == date
    )
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in (tmp_path / "web 100%").iterdir()
    )
    assert content.count(b"WARC/1.1\r\nWARC-Type: ") == len(rows)
    with pytest.raises(UnmanagedDirectoryError):
        write_warc(pages_df, output_dir)


def test_task_retries_write_each_record_exactly_once(spark, tmp_path):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor was lost")

    pages_df = spark.range(0, 3000, numPartitions=3).selectExpr(
        "id AS page_id", "'u' AS url", "string(id) AS html"
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        assert (
            write_warc(pages_df.mapInArrow(fail_once, PAGES_SCHEMA), str(tmp_path))
            == 3000
        )
    assert_same_rows(
        read_warc(spark, str(tmp_path)).select("page_id"), zip(range(3000))
    )


@pytest.mark.parametrize("split_bytes", [1, 2, 7, 61, 10_000])
def test_each_record_is_read_by_exactly_one_split(split_bytes):
    payloads = [random.Random(seed).randbytes(seed * 5) for seed in range(12)]
    assert read_in_ranges(b"".join(map(member, payloads)), split_bytes) == payloads


@pytest.mark.parametrize("split_bytes", [997, 40_000])
def test_magic_bytes_and_nested_archives_in_payload_are_not_parsed_as_records(
    split_bytes,
):
    nested_archive = b"".join(
        member(random.Random(seed).randbytes(9000)) for seed in range(20)
    )
    payloads = [
        b"first",
        b"\x1f\x8b\x08" * 500,
        nested_archive,
        gzip.compress(b"no record") * 50,
        b"x" * 2000 + member(b"in"),
    ]
    assert (
        read_in_ranges(
            b"".join(member(payload, level=0) for payload in payloads), split_bytes
        )
        == payloads
    )


@pytest.mark.parametrize("split_bytes", [100, 1000, 10_000])
def test_corrupt_archive_raises_value_error(split_bytes):
    # The archives are intentionally corrupted.
    archive = b"".join(member(random.Random(seed).randbytes(300)) for seed in range(10))
    for corrupt_archive in (
        archive[:-5],
        archive[:1700] + b"\x00\xff" + archive[1702:],
        b"junk" + archive,
    ):
        with pytest.raises(ValueError, match="damaged"):
            read_in_ranges(corrupt_archive, split_bytes)
