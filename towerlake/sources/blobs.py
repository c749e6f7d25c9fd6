"""Byte-level access to files from inside Spark tasks.

Spark's built-in file sources skip empty files and hidden folders, and hold the full file listing on
the driver. Tasks that scan landing folders list and stream files with PyArrow filesystems instead.
"""

from __future__ import annotations

import hashlib
import io
import posixpath
import re
import sys
from collections.abc import Iterator, Mapping

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from towerlake.sources.filesystem import get_hadoop_conf

BLOCK_BYTES = 1 << 20

_S3_SCHEMES = ("s3", "s3a", "s3n")

# Maps Hadoop S3A configuration keys to PyArrow S3FileSystem options.
_S3_OPTIONS = {
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
}

_LOCATION_PATTERN = re.compile(
    r"(?:(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<host>[^/]*))?)?(?P<path>.*)", re.DOTALL
)


def extract_path(uri: str) -> str:
    """Return a URI's path without the scheme and authority."""
    return _LOCATION_PATTERN.fullmatch(uri)["path"]


def _resolve_filesystem(
    uri: str, s3_options: Mapping[str, str]
) -> tuple[fs.FileSystem, str]:
    scheme, host, path = _LOCATION_PATTERN.fullmatch(uri).groups("")
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), path
    if scheme in _S3_SCHEMES:
        has_region_or_endpoint = s3_options.keys() & {"region", "endpoint_override"}
        region_options = (
            {} if has_region_or_endpoint else {"region": fs.resolve_s3_region(host)}
        )
        return fs.S3FileSystem(**s3_options, **region_options), host + path
    filesystem, prefix = fs.FileSystem.from_uri(f"{scheme}://{host}/")
    return filesystem, prefix.rstrip("/") + path


def read_text(uri: str) -> str:
    filesystem, path = _resolve_filesystem(uri, {})
    with filesystem.open_input_stream(path, compression=None) as stream:
        return stream.read().decode()


class FileTree:
    """File access relative to a fully qualified ``root``. Each task connects on first use."""

    def __init__(self, root: str, s3_options: Mapping[str, str]):
        self.root = root
        self._s3_options = s3_options
        self._connection: tuple[fs.FileSystem, str] | None = None

    def locate(self, path: str) -> tuple[fs.FileSystem, str]:
        filesystem, root_path = self._connection = (
            self._connection or _resolve_filesystem(self.root, self._s3_options)
        )
        return filesystem, f"{root_path}/{path}"

    def _open(self, path: str) -> io.BufferedReader:
        filesystem, full_path = self.locate(path)
        return io.BufferedReader(
            filesystem.open_input_stream(full_path, compression=None)
        )

    def write_text(self, path: str, text: str) -> None:
        """Create or overwrite a file. The write is idempotent, so task retries are safe."""
        filesystem, full_path = self.locate(path)
        filesystem.create_dir(posixpath.dirname(full_path))
        with filesystem.open_output_stream(full_path, compression=None) as stream:
            stream.write(text.encode())

    def first_line(self, path: str) -> str | None:
        """Return the first line without its LF or CRLF, or None if the file is empty."""
        with self._open(path) as stream:
            line = stream.readline()
        return re.sub(rb"\r?\n", b"", line).decode(errors="replace") if line else None

    def later_lines(self, path: str) -> Iterator[str]:
        """Skip the first line and yield the remaining text in blocks of complete lines."""
        with self._open(path) as stream:
            stream.readline()
            while block := stream.read(BLOCK_BYTES):
                yield (block + stream.readline()).decode(errors="replace")

    def sha256(self, path: str) -> str:
        with self._open(path) as stream:
            return hashlib.file_digest(stream, "sha256").hexdigest()

    def entries(self, folder: str, recursive: bool) -> Iterator[tuple[str, int | None]]:
        """Yield (path, size) for each entry in a folder; size is None for subfolders."""
        filesystem, root_path = self.locate("")
        selector = fs.FileSelector(
            (root_path + folder).rstrip("/"), allow_not_found=True, recursive=recursive
        )
        for info in filesystem.get_file_info(selector):
            yield info.path.removeprefix(root_path), info.size if info.is_file else None


def open_file_tree(spark: SparkSession, root: str) -> FileTree:
    """Create a FileTree with the session's S3 endpoint and credentials, preferring per-bucket ones."""
    scheme, bucket, _ = _LOCATION_PATTERN.fullmatch(root).groups("")
    prefixes = ("fs.s3a", f"fs.s3a.bucket.{bucket}") if scheme in _S3_SCHEMES else ()
    hadoop_conf = get_hadoop_conf(spark)
    options = {
        option: value
        for prefix in prefixes
        for name, option in _S3_OPTIONS.items()
        if (value := hadoop_conf.get(f"{prefix}.{name}"))
    }
    return FileTree(root, options)


# Pickle this module by value with task closures so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
