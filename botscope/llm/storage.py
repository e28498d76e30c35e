"""Binary files in the shared folder, reached from Python tasks through the file system the path names."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

import pyarrow.fs as pafs


def open_storage(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or URI and the path inside it."""
    return pafs.FileSystem.from_uri(path if "://" in path or path.startswith("/") else f"file://{path.removeprefix('file:')}")


@contextmanager
def new_file(folder: str, name: str):
    """Write one file that no other attempt of the same task can touch.

    Yields (stream, file name); the name carries a random part, and readers only
    open files that a finished task has reported.
    """
    fs, at = open_storage(folder)
    fs.create_dir(at, recursive=True)
    stem, dot, ending = name.partition(".")
    unique = f"{stem}-{uuid.uuid4().hex}{dot}{ending}"
    with fs.open_output_stream(f"{at}/{unique}", compression=None) as out:
        yield out, f"{folder}/{unique}"
