"""Reading and writing binary files from inside tasks, on local, HDFS or object storage."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs


def read_range(path: str, offset: int, size: int) -> bytes:
    """``size`` bytes of a file from ``offset`` on. A file that ends before them is an error."""
    system, location = _resolve_path(path)
    with system.open_input_file(location) as file:
        content = file.read_at(size, offset)
    if len(content) != size:
        raise OSError(f"{path} ends before byte {offset + size}")
    return content


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file that appears whole or not at all, so that a task may be lost or run twice."""
    system, location = _resolve_path(path)
    folder, name = location.rsplit("/", 1)
    system.create_dir(folder)
    draft = f"{folder}/.{name}.{uuid4().hex}"
    with system.open_output_stream(draft, compression=None) as file:
        yield file
    system.move(draft, location)


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Arrow's form of a path that Hadoop has qualified."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))
