"""Read and write WARC 1.1 web archives, with one gzip member per record.

Records are built and parsed with Spark expressions. Tasks do file I/O through pyarrow, so the directory
can be on any filesystem that pyarrow can resolve from a URI and that all executors share.
"""

import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    sequence,
    sha2,
    struct,
    when,
)

from pantrylake.errors import UnmanagedDirectoryError
from pantrylake.llm.columns import sanitize_text
from pantrylake.llm.warc_ranges import GZIP_WBITS, Record, read_records_in_range
from pantrylake.operators.joins import lookup_join
from pantrylake.operators.lineage import materialize_table
from pantrylake.sources import files
from pantrylake.sources.datasets import require_path

MIN_REVISIT_BYTES = 100
SPLIT_BYTES = 16 * 2**20

_BATCH_SIZE_BYTES = 4 * 2**20
_COMPRESSION_LEVEL = 4
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DEFAULT_URL = "about:blank"


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    date: datetime | None = None,
) -> int:
    """Write pages (`page_id`, `url`, `html`) as WARC files to a new or empty directory and return the record count.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id becomes a response
    record and the rest become revisit records that refer to it. All rows tied for the smallest id are responses.
    A row with a null id is a response only if none of its duplicates has an id. Duplicate rows each get a record.

    Null html is written as an empty payload, and payloads are never truncated. A null URL becomes `about:blank`,
    and line breaks in URLs are percent-encoded. Other columns are ignored. Empty input produces an empty directory.

    Each task writes one hidden temporary file and then renames it, so failed or retried tasks
    leave no partial or duplicate output files.
    """
    spark = pages.sparkSession
    if files.get_file_count_and_size(spark, folder)[0]:
        raise UnmanagedDirectoryError(f"{folder} already holds files")
    url = replace(replace(col("url"), lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    payload = sanitize_text("html").cast("binary")
    df = pages.select(
        "page_id",
        coalesce(url, lit(_DEFAULT_URL)).alias("url"),
        payload.alias("payload"),
    )
    df = df.withColumns(
        {"digest": sha2("payload", 256), "size": octet_length("payload")}
    )

    # Only duplicated payloads are joined back. If there are few, Spark broadcasts them and avoids shuffling the pages.
    first_page = F.min(
        when(col("page_id").isNotNull(), struct("page_id", "url"))
    ).alias("original")
    originals = (
        df.filter(col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(first_page, F.count("*").alias("n"))
    )
    df = lookup_join(
        df, materialize_table(originals.filter("n > 1").drop("n")), "digest", "left"
    )

    records = df.select(
        _build_record((date or datetime.now(UTC)).astimezone(UTC)).alias("record")
    )
    record_counts = records.mapInArrow(
        partial(_write_file, files.ensure_directory(spark, folder)), "records bigint"
    )
    return record_counts.agg(F.sum("records")).first()[0] or 0


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the `.warc.gz` files at `path` in splits of `split_bytes`, returning one row per record.

    The columns are `path` and `offset` of the record's gzip member, `warc_headers`, `http_headers`, `payload`,
    `record_type`, `record_id`, `url`, `date`, `page_id`, `refers_to` (a revisit's original page), and the
    `payload_bytes` and hexadecimal SHA-256 `payload_digest` of the full payload. The last two are read from
    the headers for revisit records and computed otherwise. Missing headers yield null.

    No index is needed, and the result does not depend on `split_bytes`. A corrupt file fails the job.
    """
    require_path(spark, path)
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(path)
        .filter("length > 0")
    )
    starts = sequence(lit(0), col("length") - 1, lit(split_bytes))
    splits = archives.select("path", explode(starts).alias("start"))
    records = splits.repartitionByRange(
        max(1, splits.count()), "path", "start"
    ).mapInArrow(
        partial(_read_ranges, split_bytes),
        "path string, offset bigint, warc_headers string, http_headers string, payload binary",
    )

    header = partial(_header_value, "warc_headers")
    is_revisit = header("WARC-Type") == "revisit"
    declared_bytes = _header_value("http_headers", "Content-Length").try_cast("long")
    declared_digest = regexp_substr(
        header("WARC-Payload-Digest"), lit("(?<=^sha256:)[0-9a-f]{64}$")
    )
    return records.withColumns(
        {
            "record_type": header("WARC-Type"),
            "record_id": header("WARC-Record-ID"),
            "url": header("WARC-Target-URI"),
            "date": header("WARC-Date").try_cast("timestamp"),
            "page_id": header("Page-ID").try_cast("long"),
            "refers_to": header("Refers-To-Page-ID").try_cast("long"),
            "payload_bytes": when(is_revisit, declared_bytes).otherwise(
                octet_length("payload")
            ),
            "payload_digest": when(is_revisit, declared_digest).otherwise(
                sha2("payload", 256)
            ),
        }
    )


def _header_value(headers: str, name: str) -> Column:
    return nullif(
        regexp_extract(headers, rf"(?i)\r\n{name}:[ \t]*([^\r]*)", 1), lit("")
    )


def _format_headers(start_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block terminated by a blank line, omitting null fields."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit(start_line), *lines, lit("\r\n")).cast("binary")


def _record_id(page_id: Column, url: Column) -> Column:
    """Build a name-based UUID, so a revisit can derive its original's record ID without a lookup."""
    name_hash = md5(concat_ws(" ", "digest", page_id, url))
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_record(date: datetime) -> Column:
    original = col("original")
    timestamp = lit(date.strftime("%Y-%m-%dT%H:%M:%SZ"))
    is_revisit = original.isNotNull() & ~original["page_id"].eqNullSafe(col("page_id"))
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": col("size"),
    }
    block = concat(
        _format_headers("HTTP/1.1 200 OK", http_fields),
        when(is_revisit, b"").otherwise(col("payload")),
    )
    revisit_fields = {
        "WARC-Profile": lit(_REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(original["page_id"], original["url"]),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": timestamp,
        "Refers-To-Page-ID": original["page_id"],
    }
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("page_id"), col("url")),
        "WARC-Date": timestamp,
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "Page-ID": col("page_id"),
        **{name: when(is_revisit, value) for name, value in revisit_fields.items()},
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(block),
    }
    return concat(_format_headers("WARC/1.1", warc_fields), block, lit(b"\r\n\r\n"))


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path, which unlike a URI is not percent-encoded, to a pyarrow filesystem and path."""
    return FileSystem.from_uri(quote(path, safe=":/@").replace("s3a://", "s3://", 1))


def _write_file(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (record.as_buffer() for batch in batches for record in batch["record"])
    if (first := next(records, None)) is None:
        return
    fs, output_dir = _resolve_path(folder)
    temp_path = f"{output_dir}/.{uuid.uuid4().hex}.open"
    count = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BATCH_SIZE_BYTES
    ) as file:
        for record in chain([first], records):
            file.write(zlib.compress(record, _COMPRESSION_LEVEL, GZIP_WBITS))
            count += 1
    fs.move(
        temp_path, f"{output_dir}/pages-{TaskContext.get().partitionId():05d}.warc.gz"
    )
    yield pa.record_batch({"records": [count]})


def _read_ranges(
    split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [list(column) for column in zip(*rows)], names=["path", *Record._fields]
        )

    buffer, buffered_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        fs, file_path = _resolve_path(split["path"])
        with fs.open_input_file(file_path) as file:
            for record in read_records_in_range(
                file, split["start"], split["start"] + split_bytes, split["path"]
            ):
                buffer.append((split["path"], *record))
                buffered_bytes += len(record.warc_headers) + len(record.payload)
                if buffered_bytes >= _BATCH_SIZE_BYTES:
                    yield to_record_batch(buffer)
                    buffer, buffered_bytes = [], 0
    if buffer:
        yield to_record_batch(buffer)
