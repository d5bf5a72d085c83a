"""Text statistics computed with built-in Spark expressions, without a shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    concat,
    get,
    least,
    length,
    lit,
    pmod,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from starloom.llm.corpus import WORD_PATTERN, bind_once, split_words

WINDOW_WORDS = 5
# Symbols typical of markup, tables and decorative text.
SYMBOLS = "[#*$%&|<>]"

_POSITION_BITS = 30


def text_measures(text: Column) -> Column:
    """Return a struct of counts over the whole text. All counts are 0 for null text.

    - ``n_words``, ``word_chars``: number of words and their total length in code points.
    - ``n_symbols``, ``n_capitals``: characters matching ``SYMBOLS``, and uppercase letters.
    - ``n_lines``, ``n_dup_lines``: lines containing a word, and how many duplicate an earlier line.
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once.
    """
    text = coalesce(text, lit(""))

    def count_matching_chars(pattern: str) -> Column:
        return length(text) - length(regexp_replace(text, f"{pattern}+", ""))

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": count_matching_chars(SYMBOLS),
            "n_capitals": count_matching_chars(r"\p{Lu}"),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(
        split_words(text),
        lambda words: bind_once(lines, lambda lines: build_counts(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    A cheap hash prefilter eliminates most texts and windows. The rest are compared as strings.
    """
    n_windows = size(words) - (WINDOW_WORDS - 1)

    def count_from_hashes(hashes: Column) -> Column:
        repeated_starts = _repeated_starts(words, _starts_with_equal_hashes(hashes))
        all_distinct = size(array_distinct(hashes)) == n_windows
        return when(all_distinct, 0).otherwise(
            bind_once(sort_array(repeated_starts), _count_covered_words)
        )

    bigram_hashes = bind_once(
        transform(words, lambda word: xxhash64(word)),
        lambda hashes: _combine_hashes(hashes, 1),
    )
    fourgram_hashes = bind_once(
        bigram_hashes, lambda hashes: _combine_hashes(hashes, 2)
    )
    return when(n_windows < 2, 0).otherwise(
        bind_once(F.slice(fourgram_hashes, 1, n_windows), count_from_hashes)
    )


def _combine_hashes(hashes: Column, offset: int) -> Column:
    """Combine each hash with the hash ``offset`` positions after it."""
    lead_hashes = F.slice(hashes, 1 + offset, size(hashes))
    return zip_with(
        hashes, lead_hashes, lambda a, b: shiftleft(a, offset).bitwiseXOR(b)
    )


def _starts_with_equal_hashes(hashes: Column) -> Column:
    """Return the start positions of windows with duplicate hashes.

    Hash and position are packed into one integer, which Spark sorts much faster than a struct.
    """
    packed = transform(hashes, lambda value, i: shiftleft(value, _POSITION_BITS) + i)
    candidates = _filter_duplicate_keys(
        packed, lambda entry: shiftright(entry, _POSITION_BITS)
    )
    return transform(
        candidates, lambda entry: pmod(entry, 1 << _POSITION_BITS).cast("int")
    )


def _repeated_starts(words: Column, starts: Column) -> Column:
    def build_entry(start: Column) -> Column:
        window = array_join(F.slice(words, start + 1, WINDOW_WORDS), " ")
        return concat(window, lit("\n"), start.cast("string"))

    entries = transform(starts, build_entry)
    duplicates = _filter_duplicate_keys(
        entries, lambda entry: substring_index(entry, "\n", 1)
    )
    return transform(
        duplicates, lambda entry: substring_index(entry, "\n", -1).cast("int")
    )


def _filter_duplicate_keys(
    entries: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key occurs more than once. The key must be a prefix of the entry."""

    def keep_duplicates(sorted_entries: Column, keys: Column) -> Column:
        def is_duplicate(_: Column, i: Column) -> Column:
            key = get(keys, i)
            return (key == get(keys, i - 1)) | (key == get(keys, i + 1))

        return F.filter(sorted_entries, is_duplicate)

    def filter_sorted(sorted_entries: Column) -> Column:
        return bind_once(
            transform(sorted_entries, key_fn),
            lambda keys: keep_duplicates(sorted_entries, keys),
        )

    return bind_once(sort_array(entries), filter_sorted)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by at least one window. ``starts`` must be sorted ascending."""

    def non_overlapping_length(start: Column, i: Column) -> Column:
        return least(get(starts, i + 1) - start, lit(WINDOW_WORDS))

    return aggregate(
        transform(starts, non_overlapping_length), lit(0), lambda acc, x: acc + x
    )
