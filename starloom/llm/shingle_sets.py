"""Reduce documents to the few distinct shingle sets that are near-duplicate candidates.

Most documents have no near-duplicate. A set is only a candidate if the number of segments it shares
with the rest of the corpus exceeds its spare segment count. Shared segments are counted from a few
packed bytes each, and only candidate sets are built in full. The count may be an overestimate but
is never an underestimate.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, xxhash64

from starloom.llm.buffers import (
    to_binary_array,
    offsets_from_counts,
    to_byte_buffer,
    iter_chunk_slices,
    mix64,
)
from starloom.llm.corpus import nulls_last_key, repartition_if_small
from starloom.llm.parity_sketch import JaccardThreshold
from starloom.llm.word_hashes import shingle_set, iter_word_hashes
from starloom.operators.joins import lookup_join
from starloom.operators.sizing import task_count

SHINGLES_PER_BUCKET = 3_000_000

_PORTION_BYTES = 8 << 20
_BANDS = 64
_SKETCHES_TYPE = pa.list_(
    pa.struct({"sketch_id": "int64", "n_segments": "int64", "spare": "int64"})
)


def document_key() -> Column:
    """Return a key that sorts by id and is equal only for rows with the same id and text."""
    return nulls_last_key("doc_id", xxhash64("text").alias("text_hash"))


@dataclass(frozen=True)
class ShingleSets:
    """The ``width``-word shingle sets of a (doc_id, text) table, sketched for ``threshold``."""

    docs: DataFrame
    width: int
    threshold: JaccardThreshold

    def profiles(self) -> DataFrame:
        """Return (key, n_shingles, set_id, sketches) per document. Empty sets have a null set_id."""
        width, threshold = self.width, self.threshold

        def profile_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sizes, set_ids, sketches = [], [], []
                for set_id, tokens in _iter_shingle_sets(batch["text"], width):
                    sizes.append(len(tokens))
                    set_ids.append(set_id)
                    band_sketches = _iter_sketches(set_id, tokens, threshold)
                    sketches.append(
                        [
                            (i, len(s), threshold.spare_segments(tokens, s))
                            for i, s in band_sketches
                        ]
                    )
                yield pa.record_batch(
                    {
                        "key": batch["key"],
                        "n_shingles": pa.array(sizes, pa.int64()),
                        "set_id": pa.array(set_ids, pa.binary()),
                        "sketches": pa.array(sketches, _SKETCHES_TYPE),
                    }
                )

        texts_df = repartition_if_small(self._keyed_texts())
        schema = f"""{texts_df.drop("text").schema.toDDL()}, n_shingles long, set_id binary,
            sketches array<struct<sketch_id: long, n_segments: long, spare: long>>"""
        return texts_df.mapInArrow(profile_batches, schema)

    def shared_segments(
        self, total_shingles: int, band_sizes: Mapping[int, int]
    ) -> DataFrame:
        """Count each sketch's segments that also occur in another set, as (sketch_id, n_shared).

        ``band_sizes`` comes from :func:`segments_per_band` and only affects partitioning.
        """
        width, threshold = self.width, self.threshold
        n_tasks = task_count(self.docs.sparkSession)
        n_buckets = n_tasks * (total_shingles // (n_tasks * SHINGLES_PER_BUCKET) + 1)

        def pack_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in iter_chunk_slices(batch["text"], _PORTION_BYTES):
                    sets_by_id = dict(_iter_shingle_sets(batch["text"][chunk], width))
                    sketches = [
                        s
                        for item in sets_by_id.items()
                        for s in _iter_sketches(*item, threshold)
                    ]
                    if sketches:
                        yield _pack_by_bucket(sketches, n_buckets, band_sizes)

        texts_df = repartition_if_small(self.docs.select("text"))
        packed_df = texts_df.mapInArrow(
            pack_segments, "bucket int, tags binary, sketch_ids binary"
        )
        by_bucket = packed_df.repartitionById(n_tasks, "bucket").groupBy("bucket")
        shared_df = by_bucket.applyInArrow(
            _find_shared_segment_owners, "sketch_id long"
        )
        return shared_df.groupBy("sketch_id").agg(count("*").alias("n_shared"))

    def build(self, candidates_df: DataFrame) -> DataFrame:
        """Return (node, n_shingles, tokens) for documents matching ``candidates_df`` on ``key``.

        The result is partitioned by ``node``.
        """
        width = self.width

        def shingle_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sets = (
                    shingle_set(words, width)
                    for words in iter_word_hashes(batch["text"])
                )
                tokens = pa.array(map(np.ndarray.tobytes, sets), pa.binary())
                yield pa.record_batch({"node": batch["node"], "tokens": tokens})

        texts_df = lookup_join(
            self._keyed_texts(), candidates_df.select("key", "node"), ["key"], "inner"
        )
        shingled_df = texts_df.select("node", "text").mapInArrow(
            shingle_batches, "node long, tokens binary"
        )
        sets_df = shingled_df.dropDuplicates(["node"])
        return sets_df.selectExpr(
            "node", "length(tokens) div 8 AS n_shingles", "tokens"
        )

    def _keyed_texts(self) -> DataFrame:
        return self.docs.select(document_key().alias("key"), "text")


def segments_per_band(sets_df: DataFrame) -> dict[int, int]:
    """Count the segments in each size band from each set's ``sketches`` and ``copies``."""
    sketches_df = sets_df.select("copies", inline("sketches"))
    by_band = sketches_df.groupBy(col("sketch_id") % _BANDS)
    return dict(by_band.agg(F.sum(col("copies") * col("n_segments"))).collect())


def _iter_shingle_sets(
    texts: pa.Array, width: int
) -> Iterator[tuple[bytes | None, np.ndarray]]:
    for words in iter_word_hashes(texts):
        tokens = shingle_set(words, width)
        yield blake2b(tokens, digest_size=16).digest() if len(tokens) else None, tokens


def _iter_sketches(
    set_id: bytes | None, tokens: np.ndarray, threshold: JaccardThreshold
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the sketch id and segment keys for each band of the set."""
    for band in threshold.bands(len(tokens)):
        yield int.from_bytes(set_id[:7], "big") * _BANDS + band, threshold.segments(
            tokens, band
        )


def _bucket_in_band(
    keys: np.ndarray, bands: np.ndarray, n_buckets: int, band_sizes: Mapping[int, int]
) -> np.ndarray:
    """Assign each key to a bucket within the range allocated to its band.

    Only sketches in the same band can share a segment. Each bucket a sketch touches receives its id
    and returns a count, so the fan-out per sketch should be as small as possible.
    """
    sizes = np.array([band_sizes.get(band, 0) for band in range(_BANDS)])
    widths = sizes * (n_buckets / sizes.sum())
    starts = np.cumsum(widths) - widths
    positions = (keys >> 32) / 2**32 * widths[bands] + starts[bands]
    return positions.astype(np.min_scalar_type(n_buckets))


def _pack_by_bucket(
    sketches: list[tuple[int, np.ndarray]],
    n_buckets: int,
    band_sizes: Mapping[int, int],
) -> pa.RecordBatch:
    """Bucket segments by key, packing each as the key's low 31 bits plus a "shared" flag bit.

    A key that repeats within this batch is already known to be shared. Only one occurrence goes to
    its bucket and the rest are hashed by sketch id, so very common passages do not cause skew.
    """
    ids, segments = zip(*sketches)
    keys = np.concatenate(segments)
    sketch_ids = np.repeat(ids, list(map(len, segments)))
    bucket = _bucket_in_band(
        keys, (sketch_ids % _BANDS).astype(np.uint8), n_buckets, band_sizes
    )
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    previous_idx = order[duplicates]
    duplicate_idx = order[duplicates + 1]

    tags = keys.astype(np.uint32) << 1
    tags[previous_idx] |= 1
    tags[duplicate_idx] = 1
    bucket[duplicate_idx] = mix64(sketch_ids[duplicate_idx].view(np.uint64)) % n_buckets
    order = np.argsort(bucket, kind="stable")
    used_buckets, counts = np.unique(bucket[order], return_counts=True)
    return pa.record_batch(
        {
            "bucket": used_buckets.astype(np.int32),
            "tags": to_binary_array(tags[order], 4 * offsets_from_counts(counts)),
            "sketch_ids": to_binary_array(
                sketch_ids[order], 8 * offsets_from_counts(counts)
            ),
        }
    )


def _find_shared_segment_owners(bucket: pa.Table) -> pa.Table:
    """Return the ``sketch_id`` of each segment in the bucket that also occurs in another set."""
    tags = to_byte_buffer(bucket["tags"].combine_chunks())[0].view(np.uint32)
    sketch_ids = to_byte_buffer(bucket["sketch_ids"].combine_chunks())[0].view(np.int64)
    order = np.argsort(tags)
    tags, sketch_ids = tags[order], sketch_ids[order]
    same_key = np.diff(tags >> 1) == 0
    group_ids = offsets_from_counts(~same_key)
    # Duplicates of a set in different tasks emit the same segments, which must not count as shared.
    is_shared = np.zeros(len(tags), bool)
    is_shared[group_ids[1:][same_key & (np.diff(sketch_ids) != 0)]] = True
    return pa.table({"sketch_id": sketch_ids[is_shared[group_ids] | (tags & 1 == 1)]})
