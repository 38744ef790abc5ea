"""Binary files that tasks write to the session's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow import fs

from claimflow.session import is_local, local_path


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    return (fs.LocalFileSystem(), local_path(uri)) if is_local(uri) else fs.FileSystem.from_uri(uri)


@contextmanager
def new_file(folder: str, suffix: str) -> Iterator[tuple[str, BinaryIO]]:
    """A new file in ``folder`` under a name of its own, and its location.

    Every attempt of a task writes other files, so retries and duplicate
    attempts never collide; readers follow the locations that successful
    tasks return.  A failed attempt removes its file.
    """
    store, path = _store(folder)
    name = f"{uuid.uuid4().hex}{suffix}"
    store.create_dir(path, recursive=True)
    try:
        with store.open_output_stream(f"{path}/{name}", compression=None) as stream:
            yield f"{folder}/{name}", stream
    except BaseException:
        store.delete_file(f"{path}/{name}")
        raise


def open_file(location: str) -> BinaryIO:
    """Read a file from its start, without loading it whole."""
    store, path = _store(location)
    return store.open_input_stream(path, compression=None, buffer_size=1 << 20)
