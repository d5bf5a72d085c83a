"""Read WARC archives: reassemble segmented records, decode chunked bodies and resolve revisits.

Each task streams whole files. A record's segments may span multiple files, so they are grouped by
origin id. Unsegmented records are not shuffled.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    expr,
    isnull,
    length,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.llm.corpus import read_corpus_table
from starloom.llm.warc_records import (
    MalformedRecord,
    extract_http_payload,
    payload_digest,
    read_records,
)
from starloom.llm.warc_writer import write_archives
from starloom.operators.joins import lookup_join
from starloom.sources.scratch import materialize, new_temp_path
from starloom.sources.task_files import open_file

_BATCH_BYTES = 8 << 20
_RECORD_OVERHEAD_BYTES = 500
_RECORD_SCHEMA = pa.schema(
    {
        "file": "string",
        "record_id": "string",
        "record_type": "string",
        "page_id": "int64",
        "url": "string",
        "refers_to_id": "string",
        "stated_digest": "string",
        "origin_id": "string",
        "segment": "int64",
        "total_length": "int64",
        "block": "binary",
        "problem": "string",
    }
)
_HEADER_COLUMNS = _RECORD_SCHEMA.names[:7]
_DECODED_TYPE = pa.struct(
    {"payload": "binary", "payload_digest": "string", "problem": "string"}
)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per response or revisit in the folder's ``.warc`` and ``.warc.gz`` files.

    The columns are file, record_id, record_type, page_id, url, refers_to_id, payload,
    payload_digest and problem. Only valid responses have a payload. Corrupt input is not dropped
    and does not fail the job; it is flagged in ``problem`` as one of:

    - ``missing_segment``, ``conflicting_segments`` or ``wrong_total_length``. Exact duplicate
      segments are ignored.
    - ``not_http``, ``bad_chunks`` or ``wrong_digest``.
    - ``damaged_file``, emitted as a separate row after the file's readable records.
    """
    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.{warc,warc.gz}"
    )
    raw_records = files.select("_metadata.file_path").mapInArrow(
        _scan_files, from_arrow_schema(_RECORD_SCHEMA)
    )
    unsegmented = raw_records.where("segment IS NULL").selectExpr(
        *_HEADER_COLUMNS, "array(block) AS parts", "problem"
    )
    records = unsegmented.unionByName(
        reassemble_segments(raw_records.where("segment IS NOT NULL"))
    )
    captures = records.where(
        "record_type IN ('response', 'revisit') OR problem IS NOT NULL"
    )

    response_parts = expr(
        "if(record_type = 'response' AND problem IS NULL, parts, NULL)"
    )
    decode_udf = arrow_udf(_decode, from_arrow_schema(pa.schema(_DECODED_TYPE)))
    return captures.withColumn(
        "http", decode_udf(response_parts, "stated_digest")
    ).selectExpr(
        *_HEADER_COLUMNS[:-1],
        "http.payload",
        "http.payload_digest",
        "nvl(problem, http.problem) problem",
    )


def reassemble_segments(segments: DataFrame) -> DataFrame:
    """Return each segmented record's first-segment header, ordered ``parts`` and ``problem``."""
    # Cast blocks to string so that collect_set deduplicates them by byte content.
    numbered_block = struct("segment", col("block").cast("string").alias("block"))
    by_origin = segments.groupBy(
        coalesce("origin_id", "record_id").alias("origin")
    ).agg(
        F.min(when(col("segment") == 1, struct(*_HEADER_COLUMNS))).alias("first"),
        sort_array(collect_set(numbered_block)).alias("found"),
        F.max("total_length").alias("total_length"),
        F.min("file").alias("any_file"),
    )
    problem_expr = """CASE
        WHEN size(array_distinct(found.segment)) < size(found) THEN 'conflicting_segments'
        WHEN total_length IS NULL OR found.segment <> sequence(1L, size(found))
            THEN 'missing_segment'
        WHEN aggregate(found.block, 0L, (n, part) -> n + octet_length(part)) <> total_length
            THEN 'wrong_total_length' END AS problem"""
    return by_origin.selectExpr(
        "nvl(first.file, any_file) AS file",
        "origin AS record_id",
        *[f"first.{name}" for name in _HEADER_COLUMNS[2:]],
        "CAST(found.block AS array<binary>) AS parts",
        problem_expr,
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` and ``refers_to`` (page id) from the response it references.

    ``records`` should be materialized. If it does not contain the referenced response, the columns
    are null and ``problem`` is ``missing_response``.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit)
    responses = records.where("record_type = 'response'").select(
        col("record_id").alias("refers_to_id"),
        struct("problem", "page_id", *columns).alias("response"),
    )
    referenced_responses = responses.join(
        revisits.select("refers_to_id").distinct(), "refers_to_id"
    )
    unique_responses = materialize(
        referenced_responses.groupBy("refers_to_id").agg(
            F.min("response").alias("response")
        )
    )
    missing_response = when(isnull("response"), "missing_response")
    resolved = lookup_join(revisits, unique_responses, ["refers_to_id"]).withColumns(
        {
            **{name: col("response")[name] for name in columns},
            "refers_to": col("response.page_id"),
            "problem": coalesce("problem", "response.problem", missing_response),
        }
    )
    non_revisits = records.where(~is_revisit)
    return non_revisits.unionByName(resolved.drop("response"), allowMissingColumns=True)


def warc_archives(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives, then read them back and summarize each page's record."""
    folder = output_dir or new_temp_path(spark, "warc")
    write_archives(read_corpus_table(spark, tables_dir, "pages"), folder)
    records = read_archives(spark, folder)
    record_metadata = records.withColumn(
        "payload_bytes", length("payload").cast("long")
    ).drop("payload")
    return resolve_revisits(
        materialize(record_metadata), "payload_bytes", "payload_digest"
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )


def _scan_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch["file_path"].to_pylist()):
        for row in _read_archive_file(uri):
            rows.append(row)
            buffered_bytes += len(row.get("block", b"")) + _RECORD_OVERHEAD_BYTES
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _read_archive_file(uri: str) -> Iterator[dict]:
    with open_file(uri) as file:
        stream = io.BufferedReader(file, 1 << 20)
        try:
            for fields, block in read_records(
                gzip.open(stream) if uri.endswith(".gz") else stream
            ):
                yield {
                    "file": uri,
                    "record_id": fields.get("warc-record-id"),
                    "record_type": fields.get("warc-type"),
                    "page_id": _parse_long(fields.get("page-id")),
                    "url": fields.get("warc-target-uri"),
                    "refers_to_id": fields.get("warc-refers-to"),
                    "stated_digest": fields.get("warc-payload-digest"),
                    "origin_id": fields.get("warc-segment-origin-id"),
                    "segment": _parse_long(fields.get("warc-segment-number")),
                    "total_length": _parse_long(
                        fields.get("warc-segment-total-length")
                    ),
                    "block": block,
                }
        except (MalformedRecord, gzip.BadGzipFile, zlib.error, EOFError):
            yield {"file": uri, "problem": "damaged_file"}


def _parse_long(value: str | None) -> int | None:
    is_long = (
        value
        and re.fullmatch("-?[0-9]{1,19}", value)
        and -(2**63) <= int(value) < 2**63
    )
    return int(value) if is_long else None


def _decode(responses: pa.Array, stated_digests: pa.Array) -> pa.Array:
    def decode_response(parts: list[bytes] | None, expected_digest: str | None) -> dict:
        if parts is None:
            return {}
        try:
            payload = extract_http_payload(b"".join(parts))
        except MalformedRecord as error:
            return {"problem": str(error)}
        digest = payload_digest(payload)
        is_base32_sha1 = expected_digest and re.fullmatch(
            "(?i)sha1:[a-z2-7]{32}", expected_digest
        )
        if is_base32_sha1 and expected_digest[5:].upper() != digest:
            return {"problem": "wrong_digest"}
        return {"payload": payload, "payload_digest": digest}

    return pa.array(
        map(decode_response, responses.to_pylist(), stated_digests.to_pylist()),
        _DECODED_TYPE,
    )
