"""Write web pages as WARC 1.1 archives (ISO 28500) and read archives in parallel splits.

Each record is a separate gzip member. A read task scans its byte range for the gzip magic bytes,
starts at the first candidate that decodes to a WARC record, and reads every record that starts
within the range. This lets many tasks read one large file without an index.
"""

import gzip
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    expr,
    length,
    lit,
    lpad,
    md5,
    regexp_replace,
    struct,
    substring,
    translate,
    when,
)

from starward.llm.tasks import (
    create_file,
    map_batches,
    resolve_empty_folder,
    open_file,
    task_file_name,
)
from starward.llm.warc_members import WarcArchive, parse_http_message
from starward.operators.joins import balanced_join
from starward.scratch import materialize_to_parquet

# Manifest of the archives. It is written last, so it also serves as a completion marker.
_INDEX_FILE = "files.parquet"
_SUFFIX = ".warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 4 << 20
_HEADERS_TYPE = pa.map_(pa.string(), pa.string())
_RECORD_TYPE = pa.struct(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": _HEADERS_TYPE,
        "http_headers": _HEADERS_TYPE,
        "payload": pa.binary(),
    }
)
_RECORD_SCHEMA = (
    "path string, offset long, headers map<string, string>, http_headers map<string, string>,"
    " payload binary"
)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compression_level: int = 4,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row and return the file manifest.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest
    id is written as a response, and the others as revisits without a payload. Ids are stored in the
    `Page-ID` and `Refers-To-Page-ID` headers. `folder` must be empty and on storage shared by all
    tasks.

    Null html becomes an empty payload, a null URL becomes `about:blank`, and a null id is omitted
    from the headers and sorts lowest. Rows that tie for the highest id are all responses; exact
    duplicates also share a record id. Payloads are not truncated, other columns are ignored, and
    empty input produces a folder with no archives.
    """
    folder = resolve_empty_folder(pages.sparkSession, folder)
    payload = coalesce("html", lit("")).cast("binary")
    # A line break in a URL would start a new header.
    url = regexp_replace(coalesce("url", lit("about:blank")), r"[\x00-\x20]", "%20")
    captures = pages.select(
        struct("page_id", url.alias("url")).alias("page"),
        payload.alias("payload"),
        F.sha1(payload).alias("sha1"),
    )
    digests = materialize_to_parquet(
        captures.filter(length("payload") >= min_revisit_bytes).drop("payload"),
        "warc-digests",
    )
    digest_groups = digests.groupBy("sha1").agg(
        F.max("page").alias("original"), count("*").alias("n")
    )
    originals = materialize_to_parquet(
        digest_groups.filter("n > 1").drop("n"), "warc-originals"
    )
    joined = balanced_join(
        captures, originals, ["sha1"], "left", spread_by=["page"], counted=digests
    )
    records = joined.select(_serialize_record(captured_at or datetime.now(UTC)))
    write_partition = partial(_write_archive, folder=folder, level=compression_level)
    map_batches(records, write_partition, "name string, n_records long").write.parquet(
        f"{folder}/{_INDEX_FILE}"
    )
    return pages.sparkSession.read.parquet(f"{folder}/{_INDEX_FILE}")


def read_warc(
    spark: SparkSession, folder: str, split_bytes: int = 16 << 20
) -> DataFrame:
    """Read all records from the `.warc.gz` files under `folder`, regardless of `split_bytes`.

    The columns are `path`, `offset`, `headers` and `http_headers` (maps keyed by lowercase name),
    `payload` (as stored) and `record_type`. Corrupt bytes produce a row of type `damaged` at their
    offset, and reading resumes at the next record.
    """
    reader = spark.read.options(pathGlobFilter=f"*{_SUFFIX}", recursiveFileLookup=True)
    files = reader.load(str(folder), "binaryFile").filter("length > 0")
    splits = files.selectExpr(
        "path", f"explode(sequence(0L, length - 1, {split_bytes}L)) AS start"
    )
    repartitioned = splits.repartition(max(splits.count(), 1))
    records = map_batches(
        repartitioned, partial(_read_splits, split_bytes=split_bytes), _RECORD_SCHEMA
    )
    record_type = expr("if(size(headers) = 0, 'damaged', headers['warc-type'])")
    return records.withColumn("record_type", record_type)


def sha1_to_base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 to the uppercase base32 (RFC 4648) used in WARC digests."""
    groups = (
        lpad(conv(substring(sha1, i, 10), 16, 32), 8, "0") for i in range(1, 41, 10)
    )
    return translate(
        concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _serialize_record(captured_at: datetime) -> Column:
    is_revisit = expr("original IS NOT NULL AND NOT page.page_id <=> original.page_id")
    page = col("page")
    original = when(is_revisit, col("original"))
    date = lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    http_header = _format_header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": length("payload"),
        },
    )
    stored_payload = when(is_revisit, lit(b"")).otherwise(col("payload"))
    warc_header = _format_header_block(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _record_id(page),
            "WARC-Date": date,
            "WARC-Target-URI": page["url"],
            "WARC-Payload-Digest": concat(lit("sha1:"), sha1_to_base32(col("sha1"))),
            "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": when(is_revisit, _record_id(original)),
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": when(is_revisit, date),
            "Page-ID": page["page_id"],
            "Refers-To-Page-ID": original["page_id"],
            "Content-Type": lit("application/http; msgtype=response"),
            "Content-Length": length(http_header) + length(stored_payload),
        },
    )
    return concat(warc_header, http_header, stored_payload, lit(b"\r\n\r\n")).alias(
        "record"
    )


def _format_header_block(start_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block: the start line, the non-null fields and a blank line."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit(start_line), *lines, lit("\r\n")).cast("binary")


def _record_id(page: Column) -> Column:
    """Build a deterministic, name-based UUID so task retries and revisits derive the same id."""
    digest = md5(concat_ws(" ", page["page_id"], page["url"], "sha1"))
    return regexp_replace(
        digest, "(.{8})(.{4}).(...).(...)(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _write_archive(
    batches: Iterator[pa.RecordBatch], folder: str, level: int
) -> Iterator[pa.RecordBatch]:
    records = (record.as_buffer() for batch in batches for record in batch["record"])
    if (first_record := next(records, None)) is None:
        return
    file_name = task_file_name(_SUFFIX)
    record_count = 0
    with create_file(folder, file_name) as file:
        for record in chain([first_record], records):
            file.write(gzip.compress(record, level, mtime=0))
            record_count += 1
    yield pa.record_batch({"name": [file_name], "n_records": [record_count]})


def _read_splits(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(split["path"]) as file:
            for record in WarcArchive(file).records(
                split["start"], split["start"] + split_bytes
            ):
                rows.append(
                    (
                        split["path"],
                        record.start,
                        record.headers,
                        *parse_http_message(record),
                    )
                )
                buffered_bytes += len(record.block) + record.end - record.start
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_struct_array(pa.array(rows, _RECORD_TYPE))
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(rows, _RECORD_TYPE))
