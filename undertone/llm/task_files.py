"""Files that tasks read and write themselves, on any shared file system that Arrow can reach."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs

_BUFFER_BYTES = 1 << 20


def open_file(address: str) -> pa.NativeFile:
    """Opens a file for reading at any offset."""
    system, path = _resolve_filesystem(address)
    return system.open_input_file(path)


@contextmanager
def create_file(address: str) -> Iterator[pa.NativeFile]:
    """Writes under a hidden name and renames at the end, so a task that dies or runs twice leaves no broken file."""
    system, path = _resolve_filesystem(address)
    folder = posixpath.dirname(path)
    system.create_dir(folder)
    unfinished = f"{folder}/.{uuid.uuid4().hex}.tmp"
    with system.open_output_stream(
        unfinished, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    system.move(unfinished, path)


def _resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    if address.startswith("file:") or "://" not in address:
        return fs.LocalFileSystem(), posixpath.abspath(address.removeprefix("file:"))
    # Hadoop calls the same store s3a.
    return fs.FileSystem.from_uri(address.replace("s3a://", "s3://", 1))
