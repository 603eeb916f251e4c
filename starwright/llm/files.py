"""Direct file I/O from Spark tasks, in a directory shared by all executors."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def to_local_path(path: str) -> str | None:
    """Convert a Hadoop-qualified ``file:`` path to a local path. Return None for any other path."""
    return (
        "/" + path.removeprefix("file:").lstrip("/")
        if path.startswith("file:")
        else None
    )


def open_file(path: str) -> pa.NativeFile:
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_stream(fs_path, compression=None)


@contextmanager
def whole_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically. A retried task can safely overwrite it.

    The temporary file's name starts with a dot, so Spark ignores partial files from lost executors.
    """
    filesystem, fs_path = _resolve_filesystem(folder)
    filesystem.create_dir(fs_path)
    temp_path = f"{fs_path}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{fs_path}/{name}")


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    local_path = to_local_path(path)
    return (
        (fs.LocalFileSystem(), local_path)
        if local_path
        else fs.FileSystem.from_uri(path)
    )
