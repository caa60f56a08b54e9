"""Files that tasks write to the cluster's shared folder and that other tasks read."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import BinaryIO

from pyarrow import fs


def filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder named as Spark names it, and the folder's path on it."""
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def local_path(uri: str) -> str | None:
    """Where the shared folder is mounted, the file's path on every machine; None for a file in a store."""
    store, path = filesystem(uri)
    return path if isinstance(store, fs.LocalFileSystem) else None


def write_whole(folder: str, name: str, fill: Callable[[BinaryIO], None]) -> str:
    """Write ``folder/name`` so that it appears complete or not at all; returns its full name.

    A task that runs twice replaces the file by an equal one.
    """
    store, path = filesystem(folder)
    store.create_dir(path, recursive=True)
    part = f"{path}/.{name}-{uuid.uuid4().hex[:8]}"
    with store.open_output_stream(part, compression=None) as out:
        fill(out)
    store.move(part, f"{path}/{name}")
    return f"{folder}/{name}"
