"""Classify source files and extract metadata from their names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, substring_index

# Case-sensitive naming convention for source files, e.g. review-Alaska.0002.json.gz.
SUFFIX = ".json.gz"
REVIEW_MARKER = "review-"
META_MARKER = "meta-"


def is_review_file(col_name: str = "file_name") -> Column:
    return col(col_name).endswith(SUFFIX) & col(col_name).contains(REVIEW_MARKER)


def is_meta_file(col_name: str = "file_name") -> Column:
    return col(col_name).endswith(SUFFIX) & col(col_name).contains(META_MARKER)


def is_source_file(col_name: str = "file_name") -> Column:
    """Check whether the file name indicates reviews, business metadata or both."""
    return is_review_file(col_name) | is_meta_file(col_name)


def state_from_file_name(col_name: str = "file_name") -> Column:
    """Extract the state: the last dash-separated part before the first dot.

    Hyphenated names are truncated, so review-North-Dakota.json.gz yields Dakota.
    """
    return substring_index(substring_index(col_name, ".", 1), "-", -1)


def file_name_from_url(col_name: str = "url") -> Column:
    """Return everything after the last slash, including any query string."""
    return substring_index(col_name, "/", -1)
