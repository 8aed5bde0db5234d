"""Binary files that tasks write and read in a shared folder."""

from __future__ import annotations

import uuid

from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it of a folder or file URI."""
    return fs.FileSystem.from_uri(uri)


def create(folder: str, name: str, ending: str):
    """Open a new file for one task attempt; returns its URI and the stream.

    The name is new for every attempt, so a repeated or speculative task never
    touches the file of another. Readers learn the names that count from the
    rows that the successful attempt returned.
    """
    uri = f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}{ending}"
    system, path = locate(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return uri, system.open_output_stream(path, compression=None)
