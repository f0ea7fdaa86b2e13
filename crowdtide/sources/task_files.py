"""Files that a task opens itself, on any store that Arrow reaches: a shared mount, HDFS, S3 or GCS."""

import io
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs

# Connecting to a store is slow, so a task does it once.
_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


def open_file(location: str) -> pa.NativeFile:
    """A file for reading at any offset."""
    store, path = locate(location)
    return store.open_input_file(path)


def read_file(location: str) -> bytes | None:
    """The content of a file, or nothing if it is gone."""
    try:
        with open_file(location) as source:
            return source.read()
    except FileNotFoundError:
        return None


def read_lines(location: str, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """The offset and content of each line that begins in a range of bytes. The last is read to its end."""
    with open_file(location) as source:
        source.seek(max(start - 1, 0))
        lines = io.BufferedReader(source, 1 << 20)
        offset = start - 1 + len(lines.readline(end - start + 1)) if start else 0
        while offset < end and (line := lines.readline()):
            yield offset, line.removesuffix(b"\n")
            offset += len(line)


def list_folder(location: str) -> Iterator[tuple[str, int | None, int | None]]:
    """The location, size and modification time of what lies in a folder, which may be gone. Subfolders have no size."""
    store, path = locate(location)
    for entry in store.get_file_info(fs.FileSelector(path, allow_not_found=True)):
        if entry.type in (fs.FileType.File, fs.FileType.Directory):
            yield f"{location.rstrip('/')}/{entry.base_name}", (
                entry.size if entry.is_file else None
            ), entry.mtime_ns


def is_reachable_folder(location: str) -> bool:
    """Whether Arrow knows a path's store and finds a folder there."""
    try:
        store, path = locate(location)
        return store.get_file_info(path).type == fs.FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def locate(location: str) -> tuple[fs.FileSystem, str]:
    """Arrow's store and path for an absolute Hadoop path, which unlike a URI has no escapes."""
    scheme, _, rest = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    authority, _, path = rest.removeprefix("//").partition("/")
    uri = f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    if uri not in _filesystem_cache:
        _filesystem_cache[uri] = fs.FileSystem.from_uri(uri)
    store, root = _filesystem_cache[uri]
    return store, f"{root.rstrip('/')}/{path}"
