"""File operations on any Hadoop-compatible file system, using the Spark session's configuration."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import closing, contextmanager
from datetime import datetime, timedelta

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_EPOCH = datetime(1970, 1, 1)
_MILLISECOND = timedelta(milliseconds=1)


def escape_glob(path: str) -> str:
    """Escape glob characters so that Hadoop and Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def get_hadoop_conf(spark: SparkSession) -> JavaObject:
    """Return the application's Hadoop configuration with session overrides applied."""
    return spark._jsparkSession.sessionState().newHadoopConf()


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._apache = spark.sparkContext._jvm.org.apache
        self._path = self._apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(get_hadoop_conf(spark))

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, with the scheme and authority that executors need."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def find(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted relative paths under ``folder`` that match a glob pattern."""
        statuses = self._fs.globStatus(self._path(f"{escape_glob(folder)}/{pattern}"))
        if not statuses:
            return []
        # Fetch the listing as one string, "{path,path,...}", to avoid a Py4J call per path.
        paths = self._apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        listing = self._apache.commons.lang3.ArrayUtils.toString(paths)
        return sorted(f",{listing[1:-1]}".split(f",{self.qualify(folder)}/")[1:])

    def size_and_time(self, path: str) -> tuple[int, datetime]:
        """Return a file's size in bytes and its modification time in UTC."""
        status = self._fs.getFileStatus(self._path(path))
        return status.getLen(), _EPOCH + status.getModificationTime() * _MILLISECOND

    def total_size(self, path: str) -> int:
        """Return the total size of a file or folder in bytes, or 0 if the path doesn't exist."""
        return (
            self._fs.getContentSummary(self._path(path)).getLength()
            if self.exists(path)
            else 0
        )

    def set_time(self, path: str, modified_at: datetime) -> None:
        self._fs.setTimes(self._path(path), (modified_at - _EPOCH) // _MILLISECOND, -1)

    def head(self, parts: Sequence[str], num_bytes: int) -> bytes:
        """Read up to ``num_bytes`` from the start of the concatenated files."""
        buffer = b""
        for part in parts:
            if len(buffer) < num_bytes:
                with closing(self._fs.open(self._path(part))) as stream:
                    buffer += stream.readNBytes(num_bytes - len(buffer))
        return buffer

    def sha256(self, parts: Sequence[str]) -> str:
        """Return the SHA-256 of the concatenated files, streamed by the JVM in constant memory."""
        digest_utils = self._apache.commons.codec.digest.DigestUtils
        digest = digest_utils.getSha256Digest()
        for part in parts:
            with closing(self._fs.open(self._path(part))) as stream:
                digest_utils.updateDigest(digest, stream)
        return digest.digest().hex()

    def create_text(self, path: str, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        with closing(self._fs.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    def create_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        self.create_folder(posixpath.dirname(target))
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"Couldn't move {source} to {target}")

    def move(self, relative_paths: Collection[str], source: str, target: str) -> None:
        """Move paths from the ``source`` folder to ``target``, preserving their relative layout."""
        for path in relative_paths:
            self.rename(f"{source}/{path}", f"{target}/{path}")

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Yield a unique temporary path and delete it recursively on exit."""
        path = prefix + uuid.uuid4().hex
        try:
            yield path
        finally:
            self._fs.delete(self._path(path), True)
