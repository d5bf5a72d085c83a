"""Document tokenization using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from tokenizers import Tokenizer

from starloom.llm.buffers import (
    to_binary_array,
    offsets_from_counts,
    to_byte_buffer,
    iter_chunk_slices,
)
from starloom.llm.corpus import repartition_if_small
from starloom.llm.word_hashes import hash_spans, to_lowercase_buffer
from starloom.operators.sizing import estimated_bytes

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"
DEFAULT_EOS_ID = 2

_TASK_BYTES = 128 << 20
_PORTION_BYTES = 256 << 10
_ENCODE_BATCH_SIZE = 256
_TABLE_BITS = 22
_POOL_BYTES = 32 << 20
_CACHE_ENTRY_DTYPE = np.dtype([("hash", "u8"), ("start", "i4"), ("count", "i4")])

_OTHER, _BLANK, _LETTER, _PUNCTUATION = range(4)
_CHAR_CLASSES = {
    _BLANK: string.whitespace,
    _LETTER: string.ascii_letters,
    _PUNCTUATION: string.punctuation,
}
_BYTE_TO_CLASS = bytes(
    next(
        (
            char_class
            for char_class, chars in _CHAR_CLASSES.items()
            if chr(byte) in chars
        ),
        _OTHER,
    )
    for byte in range(256)
)
_PROBE_TEXT = "  It's A\ttest\n\nof 12 3 wörds \r\n\x0b\x0c " + "Ab".join(
    string.punctuation
)


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer with its end-of-sequence (EOS) token id and vocabulary size."""

    definition: str
    end_id: int
    size: int

    @classmethod
    def load(cls, path: str | None = None, eos_id: int = DEFAULT_EOS_ID) -> Vocabulary:
        """Load a tokenizer file, by default from the ``TOKENIZER_DIR`` directory.

        The definition is serialized with the job, so executors do not need access to the file.
        """
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        )
        definition = file.read_text(encoding="utf-8")
        max_id = max(eos_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(definition, eos_id, max_id + 1)

    @property
    def id_type(self) -> str:
        return id_type_for(self.size)


def id_type_for(vocabulary_size: int) -> str:
    """Return the NumPy dtype for packed ids: little-endian uint16 if they fit, otherwise uint32."""
    return "<u2" if vocabulary_size <= 1 << 16 else "<u4"


def tokenize(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return (doc_id, n_tokens, ids) per document, with ``ids`` packed as ``vocabulary.id_type``.

    EOS is the only special token added. Null or empty text produces just the EOS token.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(vocabulary)
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], _PORTION_BYTES):
                ids = encoder.encode_documents(batch["text"][chunk])
                yield pa.record_batch({"doc_id": batch["doc_id"][chunk], "ids": ids})

    texts = repartition_if_small(docs.select(col("doc_id").cast("long"), "text"))
    # Larger partitions improve the hit rate of each task's pretoken cache.
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(max(n_cores, estimated_bytes(docs) // _TASK_BYTES), 1 << 30)
    encoded = texts.coalesce(n_partitions).mapInArrow(
        encode_batches, "doc_id long, ids binary"
    )
    bytes_per_id = np.dtype(vocabulary.id_type).itemsize
    return encoded.selectExpr(
        "doc_id", f"length(ids) div {bytes_per_id} AS n_tokens", "ids"
    )


def checksums_of(cells: pa.Array, id_type: str) -> pa.Array:
    """Return the CRC-32 of each row's packed ids after casting them to little-endian uint32."""
    data, offsets = to_byte_buffer(cells)
    checksums = [
        crc32(data[start:end].view(id_type).astype("<u4"))
        for start, end in pairwise(offsets.tolist())
    ]
    return pa.array(checksums, pa.int64())


def ids_crc32(ids: str, id_type: str) -> Column:
    """Apply :func:`checksums_of` to a column of packed ids."""

    @arrow_udf("long")
    def checksums(cells: pa.Array) -> pa.Array:
        return checksums_of(cells, id_type)

    return checksums(ids)


class _Encoder:
    """Per-task tokenizer with a pretoken cache.

    Many tokenizers ignore case and whitespace and never merge a letter with the punctuation after
    it. If a probe string confirms this, texts are split into pretokens at those boundaries and
    each pretoken's ids are cached. The cache is a fixed-size table keyed by a 64-bit hash.
    """

    def __init__(self, vocabulary: Vocabulary):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = vocabulary.end_id
        self._id_type = vocabulary.id_type
        self._table = np.zeros(1 << _TABLE_BITS, _CACHE_ENTRY_DTYPE)
        self._pool = bytearray()
        expected_ids, _ = self._encode([_PROBE_TEXT])
        self._works_by_pieces = np.array_equal(
            expected_ids, self._encode_by_pieces(pa.array([_PROBE_TEXT]))[0]
        )

    def encode_documents(self, texts: pa.Array) -> pa.Array:
        if self._works_by_pieces and not self._may_hold_special_tokens(texts):
            ids, offsets = self._encode_by_pieces(texts)
        else:
            ids, offsets = self._encode(texts.fill_null("").to_pylist())
        ids_with_eos = np.insert(ids, offsets[1:], self._end_id)
        return to_binary_array(
            ids_with_eos, ids_with_eos.itemsize * (offsets + np.arange(len(offsets)))
        )

    def _may_hold_special_tokens(self, texts: pa.Array) -> bool:
        lowercase_bytes = to_lowercase_buffer(texts)[0].tobytes()
        special_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return any(
            token.content.encode().lower() in lowercase_bytes
            for token in special_tokens
        )

    def _encode(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each string's ids."""
        id_lists = []
        for start in range(0, len(strings), _ENCODE_BATCH_SIZE):
            batch = strings[start : start + _ENCODE_BATCH_SIZE]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_lists += [encoding.ids for encoding in encodings]
        ids = np.fromiter(chain.from_iterable(id_lists), self._id_type)
        return ids, offsets_from_counts(list(map(len, id_lists)))

    def _encode_by_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._pool) > _POOL_BYTES:
            self._table[:], self._pool = 0, bytearray()
        data, text_offsets = to_lowercase_buffer(texts)
        starts, ends = _find_pretoken_spans(data)
        hashes = hash_spans(data, starts, ends)
        slots = (hashes >> 64 - _TABLE_BITS).view(np.int64)
        entries = self._table.take(slots)

        misses = np.flatnonzero(entries["hash"] != hashes)
        _, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        text = data.tobytes()
        spans = zip(starts[unique_misses].tolist(), ends[unique_misses].tolist())
        new_entries = self._remember(
            [text[start:end].decode(errors="replace") for start, end in spans],
            hashes[unique_misses],
        )
        entries[misses], self._table[slots[unique_misses]] = (
            new_entries[inverse],
            new_entries,
        )

        offsets = offsets_from_counts(entries["count"])
        pool_indices = np.repeat(
            entries["start"] - offsets[:-1], entries["count"]
        ) + np.arange(offsets[-1])
        ids = np.frombuffer(self._pool, self._id_type).take(pool_indices)
        return ids, offsets[np.searchsorted(starts, text_offsets)]

    def _remember(self, pretokens: list[str], hashes: np.ndarray) -> np.ndarray:
        """Encode the pretokens, append their ids to the pool and return their cache entries."""
        ids, offsets = self._encode(pretokens)
        entries = np.empty(len(pretokens), _CACHE_ENTRY_DTYPE)
        entries["hash"], entries["count"] = hashes, np.diff(offsets)
        entries["start"] = len(self._pool) // ids.itemsize + offsets[:-1]
        self._pool += ids.tobytes()
        return entries


def _find_pretoken_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each pretoken.

    Text is split on whitespace and wherever punctuation follows a letter.
    """
    char_classes = np.frombuffer(data.tobytes().translate(_BYTE_TO_CLASS), np.uint8)
    is_boundary = np.diff(char_classes != _BLANK, prepend=False)
    is_boundary[1:] |= (char_classes[:-1] == _LETTER) & (
        char_classes[1:] == _PUNCTUATION
    )
    boundaries = np.flatnonzero(is_boundary)
    start_indices = np.flatnonzero(char_classes.take(boundaries) != _BLANK)
    return boundaries.take(start_indices), boundaries.take(start_indices + 1)
