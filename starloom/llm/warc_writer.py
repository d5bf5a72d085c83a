"""Write web pages to WARC archives, deduplicating identical payloads."""

from __future__ import annotations

import gzip
import uuid
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    first,
    length,
    lit,
    monotonically_increasing_id,
    sha1,
    struct,
    unhex,
)

from starloom.llm.corpus import nulls_last_key
from starloom.llm.warc_records import (
    build_http_header,
    build_http_response,
    serialize_segments,
)
from starloom.operators.joins import lookup_join
from starloom.sources import folders
from starloom.sources.scratch import materialize
from starloom.sources.task_files import written_whole

# The profile that the WARC standard defines for a revisit with an unchanged payload.
SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Characters with special meaning in a URL, which must not be percent-encoded.
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="


@dataclass(frozen=True)
class WarcLayout:
    """Size settings for ``.warc.gz`` files of about ``file_bytes``, one gzip member per record.

    Records larger than ``segment_bytes`` are split into continuation records, which may span
    files. Payloads use HTTP chunked encoding with chunks of ``chunk_bytes``; None disables it.
    """

    file_bytes: int = 1 << 30
    segment_bytes: int = 16 << 10
    chunk_bytes: int | None = 8 << 10


def write_archives(
    pages: DataFrame,
    output_dir: str,
    layout: WarcLayout = WarcLayout(),
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write a WARC record for each (page_id, url, html) row to ``output_dir``, which must be empty.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest id
    becomes the response record and all others, including duplicates of that row, become revisit
    records. Null ids sort last, null html is treated as empty, and a null or empty url becomes
    ``about:blank``. A ``manifest`` table of file names and sizes is written last and marks the
    output as complete.
    """
    date = (captured_at or datetime.now()).astimezone(timezone.utc)
    writer = _ArchiveWriter(
        folders.create_empty(pages.sparkSession, output_dir), layout, date
    )
    records = _plan_records(pages, min_revisit_bytes)
    manifest = records.mapInArrow(
        lambda batches: writer.write(batches), "file string, size long"
    )
    manifest.write.parquet(f"{output_dir}/manifest")


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return (page_id, url, digest, payload, row) for each record to write.

    ``payload`` is null for revisits, and ``row`` is null for deduplicated responses.
    """
    payload = coalesce("html", lit("")).cast("binary")
    captures = pages.select(
        nulls_last_key("page_id", "url").alias("page"),
        unhex(sha1(payload)).alias("digest"),
        payload.alias("payload"),
    )
    is_small = length("payload") < min_revisit_bytes
    large_captures = captures.filter(~is_small)
    responses = large_captures.groupBy("digest").agg(
        F.min("page").alias("page"), first("payload").alias("payload")
    )

    row_id = monotonically_increasing_id()
    visits = materialize(large_captures.select("page", "digest", row_id.alias("row")))
    digest_stats = visits.groupBy("digest").agg(
        F.min(struct("page", "row"))["row"].alias("first_row"), count("*").alias("n")
    )
    duplicates = lookup_join(
        visits, materialize(digest_stats.filter("n > 1")), ["digest"], "inner"
    )
    revisits = duplicates.filter("row <> first_row").select(*visits.columns)

    records = responses.unionByName(revisits, allowMissingColumns=True)
    if min_revisit_bytes:
        records = records.unionByName(
            captures.filter(is_small).withColumn("row", row_id)
        )
    return records.select("page.page_id", "page.url", "digest", "payload", "row")


@dataclass(frozen=True)
class _ArchiveWriter:
    folder_uri: str
    layout: WarcLayout
    date: datetime

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write one partition's records, rolling over to a new file at the size limit."""
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        records = chain.from_iterable(self._records(**row) for row in rows)
        for file_index, first_record in enumerate(records):
            file_name = (
                f"pages-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
            )
            with written_whole(self.folder_uri, file_name) as stream:
                for record in chain([first_record], records):
                    stream.write(gzip.compress(record, compresslevel=4, mtime=0))
                    if (size := stream.tell()) >= self.layout.file_bytes:
                        break
            yield pa.record_batch({"file": [file_name], "size": [size]})

    def _records(
        self,
        page_id: int | None,
        url: str | None,
        digest: bytes,
        payload: bytes | None,
        row: int | None,
    ) -> Iterator[bytes]:
        headers = {
            "WARC-Type": "revisit" if payload is None else "response",
            "WARC-Record-ID": self._record_id(digest, row),
            "WARC-Date": f"{self.date:%Y-%m-%dT%H:%M:%SZ}",
            "WARC-Target-URI": quote(url or "about:blank", _URL_PUNCTUATION),
            "WARC-Payload-Digest": f"sha1:{b32encode(digest).decode()}",
            "Page-ID": page_id,
            "Content-Type": "application/http; msgtype=response",
        }
        if payload is None:
            headers["WARC-Profile"] = SAME_PAYLOAD_PROFILE
            headers["WARC-Refers-To"] = self._record_id(digest, None)
            block = build_http_header(self.layout.chunk_bytes is not None)
        else:
            block = build_http_response(payload, self.layout.chunk_bytes)
        return serialize_segments(headers, block, self.layout.segment_bytes)

    def _record_id(self, digest: bytes, row_id: int | None) -> str:
        """Build a deterministic ID, so a revisit can derive its response's ID from the digest."""
        name = f"{self.folder_uri}#{self.date}/{digest.hex()}/{row_id}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
