"""WARC archives round-trip, and each record is read exactly once regardless of split size."""

import base64
import gzip
import hashlib
from random import Random

import pyarrow as pa
import pytest

from starward.llm.warc import read_warc, write_warc
from starward.llm.warc_members import WarcArchive
from starward.sources.frames import create_small_df
from tests.llm.corpus import sort_rows, random_text, with_clashing_columns
from tests.support import values

PAGE_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}


def member(block: bytes, level: int = 6) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: {len(block)}\r\n\r\n"
    return gzip.compress(header.encode() + block + b"\r\n\r\n", level)


def read_blocks_by_split(content: bytes, split_bytes: int) -> list[bytes | None]:
    archive = WarcArchive(pa.BufferReader(content))
    offsets = range(0, len(content), split_bytes)
    records = (
        record
        for start in offsets
        for record in archive.records(start, start + split_bytes)
    )
    return [record.block if record.headers else None for record in records]


@pytest.mark.parametrize("split_bytes", [997, 30_000, 10**6])
def test_gzip_magic_and_nested_archives_in_payloads_are_not_parsed_as_records(
    split_bytes,
):
    rng = Random(1)
    nested_archive = b"".join(member(rng.randbytes(3000)) for _ in range(50))
    blocks = [
        b"first",
        b"\x1f\x8b\x08" * 900,
        nested_archive,
        member(b"inner"),
        gzip.compress(b"x"),
        b"",
    ]
    assert (
        read_blocks_by_split(
            b"".join(member(block, level=0) for block in blocks), split_bytes
        )
        == blocks
    )


@pytest.mark.parametrize("split_bytes", [1, 2, 50, 10**6])
def test_corrupt_members_are_reported_once_without_losing_valid_records(split_bytes):
    # Two deliberately corrupt members: one with a bad checksum and one truncated at end of file.
    bad_checksum = member(b"c")[:-8] + bytes(8)
    truncated = member(b"e")[:-3]
    members = [member(b"a"), member(b"b"), bad_checksum, member(b"d"), truncated]
    assert read_blocks_by_split(b"".join(members), split_bytes) == [
        b"a",
        b"b",
        None,
        b"d",
        None,
    ]


def test_pages_round_trip_with_duplicates_as_revisit_records(spark, tmp_path, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    duplicate_html = "<p>the same</p>"
    edge_case_html = "é😀\r\n\r\nWARC/1.1\r\n\r\n"
    long_html = random_text(1, 50_000)
    pages = [
        *(
            (page_id, f"http://example.com/{page_id}", duplicate_html)
            for page_id in [*range(200), 199, None]
        ),
        (300, "http://example.com/\r\nWARC-Type: forged", edge_case_html),
        (301, None, None),
        (302, "", ""),
        (303, "http://example.com/long", long_html),
    ]
    pages_df = with_clashing_columns(create_small_df(spark, pages, PAGE_SCHEMA))
    files_df = write_warc(pages_df, tmp_path / "my archives", min_revisit_bytes=1)
    assert sum(values(files_df, "n_records")) == len(pages)

    records = read_warc(spark, tmp_path / "my archives", split_bytes=20_000).collect()
    actual = [
        (row.headers.get("page-id"), row.record_type, bytes(row.payload))
        for row in records
    ]
    responses = [
        (199, duplicate_html),
        (199, duplicate_html),
        (300, edge_case_html),
        (301, ""),
        (302, ""),
        (303, long_html),
    ]
    assert sort_rows(actual) == sort_rows(
        [(page_id, "revisit", b"") for page_id in [*map(str, range(199)), None]]
        + [(str(page_id), "response", html.encode()) for page_id, html in responses]
    )
    headers_by_id = {row.headers.get("page-id"): row.headers for row in records}
    digest = base64.b32encode(hashlib.sha1(duplicate_html.encode()).digest()).decode()
    assert (
        headers_by_id["7"]["warc-refers-to"] == headers_by_id["199"]["warc-record-id"]
    )
    assert headers_by_id["7"]["warc-payload-digest"] == f"sha1:{digest}"
    for file in tmp_path.glob("*/*.warc.gz"):
        assert gzip.decompress(file.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: re"
        )


def test_empty_input_writes_no_records_and_existing_output_is_rejected(spark, tmp_path):
    assert write_warc(create_small_df(spark, [], PAGE_SCHEMA), tmp_path).isEmpty()
    assert read_warc(spark, tmp_path).isEmpty()
    with pytest.raises(FileExistsError):
        write_warc(create_small_df(spark, [], PAGE_SCHEMA), tmp_path)
