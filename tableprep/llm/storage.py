"""Binary files in storage that all executors share."""

from __future__ import annotations

from pyarrow import fs


def open_storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` (a local path or a URI such as hdfs:// or s3://) and the path on it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)
