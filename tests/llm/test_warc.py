import gzip
import io
import tracemalloc
from base64 import b32encode
from collections import defaultdict
from hashlib import sha1

import pytest

from starloom.llm.warc import read_archives, resolve_revisits, warc_archives
from starloom.llm.warc_records import (
    MalformedRecord,
    extract_http_payload,
    build_http_response,
    read_records,
    serialize_record,
    serialize_segments,
)
from starloom.llm.warc_writer import WarcLayout, write_archives
from starloom.sources.scratch import materialize
from tests.llm.samples import SCHEMAS, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, make_df

# These pages and the corrupt records below are synthetic test data.
PAGES = [
    (5, "https://example.org/a", "<p>same</p>"),
    (3, "https://example.org/b", "<p>same</p>"),
    (3, "https://example.org/b", "<p>same</p>"),
    (None, None, "<p>same</p>"),
    (6, "", None),
    (7, "https://example.org/é x\r\nWARC-Type: revisit", ""),
    (8, "https://example.org/long", generate_text(1, 40_000) + "🙂"),
    (9, "https://example.org/long-again", generate_text(1, 40_000) + "🙂"),
    (
        9,
        "https://example.org/frame",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n0\r\n\r\n\x00",
    ),
    (None, "https://example.org/no-id", "<p>alone</p>"),
    (-(2**63), "https://example.org/smallest", "x"),
]
CHUNKED = b"HTTP/1.1 200 OK\r\ntransfer-encoding:\r\n Chunked\r\n\r\n"


def expected_records(pages):
    ids_by_payload = defaultdict(list)
    for page_id, _, html in pages:
        ids_by_payload[(html or "").encode()].append(page_id)
    for payload, ids in ids_by_payload.items():
        response_id, *revisit_ids = sorted(
            ids, key=lambda page_id: (page_id is None, page_id)
        )
        size_and_digest = len(payload), b32encode(sha1(payload).digest()).decode()
        yield response_id, *size_and_digest, "response", None, None
        yield from (
            (page_id, *size_and_digest, "revisit", response_id, None)
            for page_id in revisit_ids
        )


@pytest.mark.parametrize("chunk_bytes", [7, None])
def test_segments_in_different_files_are_reassembled(spark, tmp_path, chunk_bytes):
    pages = with_conflicting_columns(make_df(spark, PAGES, SCHEMAS["pages"]))
    archive_dir = tmp_path / "a folder"
    write_archives(pages, str(archive_dir), WarcLayout(20_000, 5000, chunk_bytes), 100)
    assert len(list(archive_dir.glob("*.warc.gz"))) > 5

    records = resolve_revisits(
        materialize(read_archives(spark, str(archive_dir))), "payload"
    )
    expected = [
        (page_id, (html or "").encode(), 8 if "again" in (url or "") else None, None)
        for page_id, url, html in PAGES
    ]
    assert_same_rows(
        records.select("page_id", "payload", "refers_to", "problem"), expected
    )
    assert records.select("record_id").distinct().count() == len(PAGES)


def test_reports_corruption_without_affecting_valid_records(spark, tmp_path):
    def make_headers(name, record_type="response", **extra_headers):
        base_headers = {"WARC-Type": record_type, "WARC-Record-ID": f"<{name}>"}
        return (
            base_headers
            | {"WARC-Date": "2024-01-01T00:00:00Z", "WARC-Target-URI": "x:"}
            | extra_headers
        )

    block = build_http_response(b"0123456789" * 20, 16)

    def make_segments(name):
        return list(serialize_segments(make_headers(name), block, 100))

    records = [
        serialize_record(make_headers("info", "warcinfo"), b"software: test"),
        *make_segments("shuffled")[::-1],
        *make_segments("repeated") * 2,
        *make_segments("no-first")[1:],
        *make_segments("no-last")[:-1],
        *make_segments("gap")[:1] + make_segments("gap")[2:],
        *make_segments("conflict")
        + [make_segments("conflict")[1].replace(b"0123", b"3210")],
        *[
            segment.replace(b"Total-Length: ", b"Total-Length: 1")
            for segment in make_segments("length")
        ],
        serialize_record(make_headers("chunks"), block[:-9]),
        serialize_record(
            make_headers("digest", **{"WARC-Payload-Digest": "sha1:" + "A" * 32}), block
        ),
        serialize_record(
            make_headers("orphan", "revisit", **{"WARC-Refers-To": "<gone>"}), b""
        ),
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    members = [
        gzip.compress(serialize_record(make_headers(name), block))
        for name in ("before-cut", "cut")
    ]
    (tmp_path / "cut.warc.gz").write_bytes(b"".join(members)[:-40])

    rows = resolve_revisits(
        materialize(read_archives(spark, str(tmp_path))), "payload"
    ).collect()
    assert {row.record_id: row.problem for row in rows} == {
        "<shuffled>": None,
        "<repeated>": None,
        "<before-cut>": None,
        "<no-first>": "missing_segment",
        "<no-last>": "missing_segment",
        "<gap>": "missing_segment",
        "<conflict>": "conflicting_segments",
        "<length>": "wrong_total_length",
        "<chunks>": "bad_chunks",
        "<digest>": "wrong_digest",
        "<orphan>": "missing_response",
        None: "damaged_file",
    }
    assert all(
        row.payload == (None if row.problem else b"0123456789" * 20) for row in rows
    )


def test_corrupt_content_length_does_not_overallocate_memory():
    stream = io.BufferedReader(
        io.BytesIO(b"WARC/1.1\r\nContent-Length: 9999999999\r\n\r\nshort")
    )
    tracemalloc.start()
    try:
        with pytest.raises(MalformedRecord, match="bad_length"):
            next(read_records(stream))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 32 << 20


def test_reads_large_block_without_truncation():
    blocks = [bytes(range(256)) * 80_001, b"", b"next"]
    stream = io.BytesIO(b"".join(serialize_record({}, block) for block in blocks))
    assert [block for _, block in read_records(stream)] == blocks


def test_chunk_extensions_and_trailers_are_skipped():
    body = b"3;note=1\r\nabc\r\nA \r\n01234\r\n789\r\n0\r\nExpires: never\r\n\r\n"
    assert extract_http_payload(CHUNKED + body) == b"abc01234\r\n789"


@pytest.mark.parametrize(
    "body", [b"", b"3\r\nabcd\r\n0\r\n\r\n", b"-1\r\n", b"3\r\nabc\r\n"]
)
def test_rejects_malformed_chunks(body):
    with pytest.raises(MalformedRecord):
        extract_http_payload(CHUNKED + body)


def test_empty_table_returns_no_records(spark, empty_corpus):
    assert warc_archives(spark, empty_corpus).count() == 0
