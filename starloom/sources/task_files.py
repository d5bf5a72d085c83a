"""Streaming file I/O within tasks, for formats that Spark has no reader or writer for.

Paths must be fully qualified URIs (see ``folders.uri``) on a file system that pyarrow supports:
a mounted directory, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads of its raw bytes, without decompression."""
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_input_file(path)


@contextmanager
def written_whole(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file and rename it on success, so readers never see a partial file.

    A retried task overwrites the file from its previous attempt.
    """
    file_system, folder = FileSystem.from_uri(folder_uri)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
    with file_system.open_output_stream(temp_path, buffer_size=1 << 20) as stream:
        yield stream
    file_system.move(temp_path, f"{folder}/{name}")
