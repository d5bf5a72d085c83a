"""Detect license notices using a positional index of their rarest words.

The first pass computes the document frequency of each template word. The second pass looks up the
positions of a template's rarest key words, keeps those whose relative offsets match the template,
and verifies its key phrases there. Only word counts are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    lit,
    size,
    sort_array,
)

from starloom.llm.buffers import iter_chunk_slices
from starloom.llm.corpus import read_corpus_table, repartition_if_small
from starloom.llm.license_templates import BASE_TEMPLATES, NOTICE_TEMPLATES
from starloom.llm.word_hashes import build_byte_mask, hash_words

# Matches digits, letters (after ASCII lowercasing) and all non-ASCII characters.
LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_WORD_BYTE_MASK = build_byte_mask(LICENSE_WORD_PATTERN)
_N_ANCHORS = 3
_PORTION_BYTES = 1 << 20
# Positions are encoded as text index * stride + word index, so a match cannot span two texts.
_TEXT_STRIDE = 1 << 32
_NOTICE_SCHEMA = (
    "struct<label: string, start: long, n_words: long, score: double, is_base: boolean>"
)
_NOTICE_ARROW_TYPE = pa.struct(
    {
        "label": "string",
        "start": "int64",
        "n_words": "int64",
        "score": "double",
        "is_base": "bool",
    }
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = NOTICE_TEMPLATES,
    base_templates: Sequence[tuple[str, str]] = BASE_TEMPLATES,
    min_score: float = 0.7,
    slack: int = 4,
) -> DataFrame:
    """Scan each document for license notices, returning (doc_id, n_words, notices).

    A notice is (label, start, n_words, score, is_base). ``start`` is a zero-based word offset.
    ``score`` is the IDF-weighted fraction of template words found within ``slack`` words of their
    expected position. A notice nested in a longer one is dropped unless it is a base notice. Null
    or empty text has no words or notices. Duplicate rows are each scanned and counted.
    """
    parsed = [_Template.parse(*template, is_base=True) for template in base_templates]
    parsed += [_Template.parse(*template, is_base=False) for template in templates]
    vocabulary = np.unique(np.concatenate([template.words for template in parsed]))
    texts = repartition_if_small(docs.select("doc_id", "text"))
    idf = _compute_idf(texts.select("text"), vocabulary)
    matchers = [
        _TemplateMatcher(template, vocabulary, idf, min_score, slack)
        for template in parsed
    ]

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, postings in _index_batches(batches, vocabulary):
            matches = [[] for _ in range(len(batch))]
            for matcher in matchers:
                for text_idx, notice in matcher.notices(postings):
                    matches[text_idx].append(notice)
            notices = pa.array(
                map(_drop_nested_notices, matches), pa.list_(_NOTICE_ARROW_TYPE)
            )
            columns = {
                "doc_id": batch["doc_id"],
                "n_words": postings.n_words,
                "notices": notices,
            }
            yield pa.record_batch(columns)

    schema = f"{texts.drop('text').schema.toDDL()}, n_words long, notices array<{_NOTICE_SCHEMA}>"
    return texts.mapInArrow(scan_batches, schema)


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's license labels, base notice offsets and highest notice score."""
    scanned = scan_licenses(read_corpus_table(spark, tables_dir, "documents"))
    base_notices = F.filter("notices", lambda notice: notice["is_base"])

    def format_labels(notices: Column) -> Column:
        return array_join(sort_array(array_distinct(notices["label"])), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        size(base_notices).cast("long").alias("n_base"),
        array_min(base_notices["start"]).alias("first_word"),
        array_max(base_notices["start"]).alias("last_word"),
        format_labels(base_notices).alias("base_labels"),
        format_labels(col("notices")).alias("labels"),
        coalesce(array_max("notices.score"), lit(0.0)).alias("score"),
    )


@dataclass(frozen=True)
class _Template:
    label: str
    words: np.ndarray
    key_phrases: list[range]
    is_base: bool

    @classmethod
    def parse(cls, label: str, text: str, is_base: bool) -> _Template:
        words, offsets = hash_words(pa.array(re.split("{{|}}", text)), _WORD_BYTE_MASK)
        key_phrases = list(map(range, offsets[1:-1:2], offsets[2::2]))
        if not key_phrases or not all(key_phrases):
            raise ValueError(
                f"A template for {label} lacks a key phrase in double braces."
            )
        return cls(label, words, key_phrases, is_base)


class _Postings:
    """Positional inverted index of the vocabulary words in a batch of texts."""

    def __init__(self, texts: pa.Array, vocabulary: np.ndarray):
        hashes, offsets = hash_words(texts, _WORD_BYTE_MASK)
        self.n_words = np.diff(offsets)
        word_ids = np.searchsorted(vocabulary, hashes)
        hits = np.flatnonzero(vocabulary.take(word_ids, mode="clip") == hashes)
        hits = hits[np.argsort(word_ids[hits], kind="stable")]
        self._word = word_ids[hits]
        self._text = np.searchsorted(offsets, hits, "right") - 1
        self._position = self._text * _TEXT_STRIDE + hits - offsets[self._text]
        self._bounds = np.searchsorted(self._word, np.arange(len(vocabulary) + 1))

    def of(self, word_id: int) -> np.ndarray:
        return self._position[self._bounds[word_id] : self._bounds[word_id + 1]]

    def document_frequencies(self) -> np.ndarray:
        is_first = (np.diff(self._word, prepend=-1) != 0) | (
            np.diff(self._text, prepend=-1) != 0
        )
        return np.bincount(self._word[is_first], minlength=len(self._bounds) - 1)


class _TemplateMatcher:
    """Matcher for one template. Anchors come from key phrases, so every match must contain them."""

    def __init__(
        self,
        template: _Template,
        vocabulary: np.ndarray,
        idf: np.ndarray,
        min_score: float,
        slack: int,
    ):
        self._template = template
        self._min_score = min_score
        self._slack = slack
        self._words = np.searchsorted(vocabulary, template.words)
        self._weights = idf[self._words]
        key_offsets = [offset for phrase in template.key_phrases for offset in phrase]
        self._anchors = sorted(key_offsets, key=lambda offset: -self._weights[offset])[
            :_N_ANCHORS
        ]

    def notices(self, postings: _Postings) -> Iterator[tuple[int, dict]]:
        """Yield (text index, notice) for each match of the template."""
        starts = self._aligned(postings)
        if not len(starts):
            return
        starts = self._with_key_phrases(starts, postings)
        matched_weight = sum(
            weight * _occurs_near(postings.of(word_id), starts + offset, self._slack)
            for offset, (word_id, weight) in enumerate(zip(self._words, self._weights))
        )
        metadata = {"label": self._template.label, "is_base": self._template.is_base}
        scores = np.round(matched_weight / self._weights.sum(), 6)
        for position, score in zip(starts.tolist(), scores.tolist()):
            if score >= self._min_score:
                text_idx = (position + self._anchors[0]) // _TEXT_STRIDE
                start = position - text_idx * _TEXT_STRIDE
                first = max(start, 0)
                stop = min(start + len(self._words), postings.n_words[text_idx])
                yield text_idx, metadata | {
                    "start": first,
                    "n_words": stop - first,
                    "score": score,
                }

    def _aligned(self, postings: _Postings) -> np.ndarray:
        """Return candidate start positions where the template's rarest key words align."""
        rarest, *others = self._anchors
        starts = postings.of(self._words[rarest]) - rarest
        for offset in others:
            starts = starts[
                _occurs_near(
                    postings.of(self._words[offset]), starts + offset, self._slack
                )
            ]
        return starts

    def _with_key_phrases(self, starts: np.ndarray, postings: _Postings) -> np.ndarray:
        for phrase in self._template.key_phrases:
            matches = postings.of(self._words[phrase.start])
            for offset, word_id in enumerate(self._words[phrase]):
                matches = matches[
                    _occurs_near(postings.of(word_id), matches + offset, 0)
                ]
            slack = 0 if self._anchors[0] in phrase else self._slack
            starts = starts[_occurs_near(matches, starts + phrase.start, slack)]
        return starts


def _occurs_near(positions: np.ndarray, expected: np.ndarray, slack: int) -> np.ndarray:
    """Return whether each expected position is within ``slack`` of any of the sorted positions."""
    return positions.searchsorted(expected - slack) < positions.searchsorted(
        expected + slack + 1
    )


def _drop_nested_notices(notices: list[dict]) -> list[dict]:
    result, max_stop = [], 0
    for notice in sorted(
        notices, key=lambda n: (n["start"], -n["n_words"], -n["score"])
    ):
        stop = notice["start"] + notice["n_words"]
        if notice["is_base"] or stop > max_stop:
            result.append(notice)
        max_stop = max(max_stop, stop)
    return result


def _index_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, _Postings]]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], _PORTION_BYTES):
            yield batch[chunk], _Postings(batch["text"][chunk], vocabulary)


def _compute_idf(texts: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary), np.int64)
        for _, postings in _index_batches(batches, vocabulary):
            counts += postings.document_frequencies()
        yield pa.record_batch({"word": np.arange(len(counts)), "n": counts})

    partial_counts = texts.mapInArrow(count_partition, "word long, n long")
    totals = partial_counts.groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.zeros(len(vocabulary))
    frequencies[totals["word"].to_numpy()] = totals["n"].to_numpy()
    return 1 + np.log((1 + texts.count()) / (1 + frequencies))
