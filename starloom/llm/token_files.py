"""Compact binary storage for token ids, Huffman-encoded using corpus-wide frequencies.

Folder layout:

- ``code.bin``: the canonical Huffman code length of each id, one byte per id.
- ``tokens-NNNNNN.bin``: frames of consecutive documents. Each frame contains a magic number, a
  checksum, a header, a document table, the bit offset of every block, and the encoded ids. All
  numbers are little-endian.
- ``index``: a Parquet table of frame locations. It is written last and acts as the commit marker.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, xxhash64

from starloom.llm.buffers import (
    to_binary_array,
    offsets_from_counts,
    iter_run_slices,
    to_byte_buffer,
    iter_chunk_slices,
)
from starloom.llm.corpus import read_corpus_table
from starloom.llm.huffman import (
    HuffmanCode,
    block_sizes,
    count_blocks,
    compute_code_lengths,
)
from starloom.llm.prefix_sums import PrefixSums, append_row_id
from starloom.llm.tokens import Vocabulary, checksums_of, id_type_for, tokenize
from starloom.operators.sizing import task_count
from starloom.sources import folders
from starloom.sources.scratch import materialize, new_temp_path, release
from starloom.sources.task_files import open_file, written_whole

FRAME_BYTES = 2 << 20

_CODE_FILE = "code.bin"
_INDEX_SCHEMA = "file string, offset long, size long, start long, stop long"
_MAGIC = b"HUF1"
_CHECKSUM_BYTES = 8
_HEADER_DTYPE = np.dtype([("start", "<i8"), ("documents", "<u4"), ("blocks", "<u4")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("lacks_id", "?"), ("n_tokens", "<u4")])
_CODEC_BATCH_BYTES = 128 << 10


def write_token_files(
    docs: DataFrame, folder: str, vocabulary: Vocabulary, max_code_bits: int = 18
) -> None:
    """Write all documents' token ids to ``folder``, sorted by ``doc_id``. The folder must be empty.

    Null ``doc_id`` values sort first, and ties are broken by a hash of the tokens. Null or empty
    text is stored as just the EOS token. Documents are encoded before the shuffle that sorts them.
    """
    folder_uri = folders.create_empty(docs.sparkSession, folder)
    sort_key = append_row_id(array("doc_id", xxhash64("ids")))
    tokens = materialize(
        tokenize(docs, vocabulary).withColumn("key", sort_key), compression="zstd"
    )
    code_lengths = compute_code_lengths(_count_ids(tokens, vocabulary), max_code_bits)
    with written_whole(folder_uri, _CODE_FILE) as stream:
        stream.write(code_lengths.tobytes())

    sorted_docs = PrefixSums(tokens, ["n_tokens"]).add_to(_encode(tokens, code_lengths))
    index = sorted_docs.mapInArrow(
        lambda batches: _write_frames(batches, folder_uri), _INDEX_SCHEMA
    )
    index.write.parquet(f"{folder}/index")
    release(tokens)


class TokenFiles:
    """Reader for :func:`write_token_files` output. Token ids are returned packed as ``id_type``.

    A corrupt or truncated frame fails the job.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._uri = folders.uri(spark, folder)
        self._index = spark.read.parquet(f"{folder}/index")
        with open_file(f"{self._uri}/{_CODE_FILE}") as file:
            self._lengths = np.frombuffer(file.read(), np.uint8)
        self.id_type = id_type_for(len(self._lengths))

    def documents(self) -> DataFrame:
        """Return (doc_id, start, n_tokens, ids), where ``start`` is the global token offset."""
        return self._decode("ids", "binary", lambda packed: packed)

    def checksums(self) -> DataFrame:
        """Return :meth:`documents` with ``ids_crc32`` in place of ``ids``.

        Checksums are computed in the decoder, so the token ids are never sent back to Spark.
        """
        return self._decode(
            "ids_crc32", "long", partial(checksums_of, id_type=self.id_type)
        )

    def _decode(
        self, name: str, kind: str, convert: Callable[[pa.Array], pa.Array]
    ) -> DataFrame:
        """Decode all frames and ``convert`` the packed ids to column ``name`` of type ``kind``."""
        uri = self._uri
        code_lengths = self._lengths
        id_type = self.id_type

        def decode_frames(
            index_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            codec = HuffmanCode(code_lengths)
            for frame in _read_frames(index_batches, uri):
                ids = codec.decode(
                    frame.data, frame.checkpoints, block_sizes(frame.n_tokens)
                )
                ids = ids.astype(id_type)
                offsets = offsets_from_counts(frame.n_tokens)
                yield pa.record_batch(
                    {
                        "doc_id": frame.doc_ids,
                        "start": frame.start + offsets[:-1],
                        "n_tokens": frame.n_tokens,
                        name: convert(to_binary_array(ids, ids.itemsize * offsets)),
                    }
                )

        schema = f"doc_id long, start long, n_tokens long, {name} {kind}"
        return _repartition_index(self._index).mapInArrow(decode_frames, schema)

    def span(self, start: int, stop: int) -> DataFrame:
        """Return tokens ``[start, stop)`` as (start, ids) rows, decoding only the blocks needed."""
        uri = self._uri
        code_lengths = self._lengths
        id_type = self.id_type

        def decode_blocks(
            index_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            codec = HuffmanCode(code_lengths)
            for frame in _read_frames(index_batches, uri):
                sizes = block_sizes(frame.n_tokens)
                offsets = frame.start + offsets_from_counts(sizes)
                block_indices = np.flatnonzero(
                    (offsets[:-1] < stop) & (offsets[1:] > start)
                )
                ids = codec.decode(
                    frame.data, frame.checkpoints[block_indices], sizes[block_indices]
                )
                base_offset = offsets[block_indices[0]]
                span_ids = ids[max(start - base_offset, 0) : stop - base_offset].astype(
                    id_type
                )
                yield pa.record_batch(
                    {"start": [max(start, base_offset)], "ids": [span_ids.tobytes()]}
                )

        pruned_index = self._index.filter(
            f"greatest(start, {start:d}) < least(stop, {stop:d})"
        )
        return _repartition_index(pruned_index).mapInArrow(
            decode_blocks, "start long, ids binary"
        )


def huffman_token_files(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write Huffman-encoded token files, then read them back and return per-document checksums."""
    folder = output_dir or new_temp_path(spark, "tokens")
    docs = read_corpus_table(spark, tables_dir, "documents")
    write_token_files(docs, folder, Vocabulary.load(tokenizer_file))
    return TokenFiles(spark, folder).checksums()


@dataclass(frozen=True)
class _Frame:
    start: int
    doc_ids: pa.Array
    n_tokens: np.ndarray
    checkpoints: np.ndarray
    data: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch) -> _Frame:
        n_tokens = rows["n_tokens"].to_numpy()
        data, offsets = to_byte_buffer(rows["coded"])
        doc_bit_offsets = np.repeat(8 * offsets[:-1], count_blocks(n_tokens))
        checkpoints = doc_bit_offsets + rows["checkpoints"].flatten().to_numpy()
        return cls(
            rows["n_tokens_before"][0].as_py(),
            rows["doc_id"],
            n_tokens,
            checkpoints,
            data,
        )

    def to_bytes(self) -> bytes:
        doc_table = np.empty(len(self.doc_ids), _DOCUMENT_DTYPE)
        doc_table["doc_id"] = self.doc_ids.fill_null(0)
        doc_table["lacks_id"] = self.doc_ids.is_null()
        doc_table["n_tokens"] = self.n_tokens
        header = np.array(
            [(self.start, len(doc_table), len(self.checkpoints))], _HEADER_DTYPE
        )
        body = b"".join([header, doc_table, self.checkpoints.astype("<i8"), self.data])
        return _seal(body) + body

    @classmethod
    def from_bytes(cls, frame_bytes: bytes, place: str) -> _Frame:
        body = frame_bytes[_CHECKSUM_BYTES:]
        if not frame_bytes.startswith(_seal(body)):
            raise ValueError(f"The frame at {place} is damaged.")
        start, n_docs, n_blocks = np.frombuffer(body, _HEADER_DTYPE, 1).item()
        doc_table = np.frombuffer(
            body, _DOCUMENT_DTYPE, n_docs, offset := _HEADER_DTYPE.itemsize
        )
        checkpoints = np.frombuffer(
            body, "<i8", n_blocks, offset := offset + doc_table.nbytes
        )
        data = np.frombuffer(body, np.uint8, offset=offset + checkpoints.nbytes)
        doc_ids = pa.array(
            doc_table["doc_id"].copy(), mask=doc_table["lacks_id"].copy()
        )
        return cls(
            start, doc_ids, doc_table["n_tokens"].astype(np.int64), checkpoints, data
        )


def _seal(body: bytes) -> bytes:
    return _MAGIC + crc32(body).to_bytes(4, "little")


def _count_ids(tokens: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Return the corpus-wide frequency of each token id."""
    vocabulary_size = vocabulary.size
    id_type = vocabulary.id_type

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary_size, np.int64)
        for batch in batches:
            for chunk in iter_chunk_slices(batch["ids"], FRAME_BYTES):
                ids = to_byte_buffer(batch["ids"][chunk])[0].view(id_type)
                counts += np.bincount(ids, minlength=vocabulary_size)
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = tokens.select("ids").mapInArrow(count_partition, "id long, n long")
    total_counts = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.zeros(vocabulary_size, np.int64)
    frequencies[total_counts["id"].to_numpy()] = total_counts["n"].to_numpy()
    return frequencies


def _encode(tokens: DataFrame, code_lengths: np.ndarray) -> DataFrame:
    """Huffman-encode each document, replacing ``ids`` with ``coded`` and ``checkpoints``."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = HuffmanCode(code_lengths)
        for batch in batches:
            for chunk in iter_chunk_slices(batch["ids"], _CODEC_BATCH_BYTES):
                rows = batch[chunk]
                ids = to_byte_buffer(rows["ids"])[0].view(
                    id_type_for(len(code_lengths))
                )
                n_tokens = rows["n_tokens"].to_numpy()
                data, offsets, checkpoints = codec.encode(ids, n_tokens)
                doc_checkpoints = pa.ListArray.from_arrays(
                    offsets_from_counts(count_blocks(n_tokens)), checkpoints
                )
                encoded = rows.drop_columns("ids").append_column(
                    "coded", to_binary_array(data, offsets)
                )
                yield encoded.append_column("checkpoints", doc_checkpoints)

    schema = (
        tokens.drop("ids").schema.toDDL() + ", coded binary, checkpoints array<long>"
    )
    return tokens.mapInArrow(encode_batches, schema)


def _write_frames(
    batches: Iterator[pa.RecordBatch], folder_uri: str
) -> Iterator[pa.RecordBatch]:
    """Write one file per partition and yield the index entries for its frames."""
    runs = (
        batch[run]
        for batch in batches
        for run in iter_run_slices(batch["partition"].to_numpy())
    )
    for partition, partition_runs in groupby(
        runs, lambda run: run["partition"][0].as_py()
    ):
        file_name = f"tokens-{partition:06d}.bin"
        entries = []
        frame_batches = (
            run[chunk]
            for run in partition_runs
            for chunk in iter_chunk_slices(run["coded"], FRAME_BYTES)
        )
        with written_whole(folder_uri, file_name) as stream:
            for frame in map(_Frame.of, frame_batches):
                offset, size = stream.tell(), stream.write(frame.to_bytes())
                token_range = {
                    "start": frame.start,
                    "stop": frame.start + frame.n_tokens.sum(),
                }
                entries.append(
                    {"file": file_name, "offset": offset, "size": size, **token_range}
                )
        yield pa.RecordBatch.from_pylist(entries)


def _repartition_index(index: DataFrame) -> DataFrame:
    return index.repartitionByRange(task_count(index.sparkSession), "start")


def _read_frames(
    index_batches: Iterator[pa.RecordBatch], folder_uri: str
) -> Iterator[_Frame]:
    for batch in index_batches:
        for entry in batch.to_pylist():
            with open_file(f"{folder_uri}/{entry['file']}") as file:
                frame_bytes = file.read_at(entry["size"], entry["offset"])
            yield _Frame.from_bytes(
                frame_bytes, f"byte {entry['offset']} of {entry['file']}"
            )
