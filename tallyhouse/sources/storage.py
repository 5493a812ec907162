"""Path and metadata operations on any Hadoop file system available to the Spark session."""

import uuid
from collections.abc import Iterator
from copy import copy
from typing import Self

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Transferring bytes from the JVM is slow, and most lines fit in one chunk of this size.
_LINE_CHUNK_BYTES = 512


class StoragePath:
    """A path resolved with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._jvm = spark._jvm
        self._fs = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._fs.makeQualified(path)

    @property
    def uri(self) -> str:
        return self._path.toString()

    def child(self, name: str) -> Self:
        """Return the path of `name` within this directory."""
        return self._at(self._path.suffix(f"/{name}"))

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a regular file."""
        return self.exists() and self._fs.getFileStatus(self._path).isFile()

    def create_folder(self) -> None:
        """Create this directory and its parents if they don't exist."""
        self._fs.mkdirs(self._path)

    def create_temporary_folder(self) -> None:
        """Create a directory that is deleted on application exit. The path must not exist."""
        if self.exists():
            raise FileExistsError(self.uri)
        self.create_folder()
        self._fs.deleteOnExit(self._path)

    def remove_own_folder(self) -> None:
        """Recursively delete this directory. Use only if the caller created it in this run."""
        self._fs.delete(self._path, True)

    def move_to(self, target: Self) -> None:
        """Move this file or directory to `target` on the same file system."""
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def names_descending(self, pattern: str) -> Iterator[str]:
        """Lazily yield the entry names that match a glob pattern, in descending order."""
        matches = self._fs.globStatus(self.child(pattern)._path) or []
        return (status.getPath().getName() for status in reversed(matches))

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_first_line(self, max_bytes: int) -> bytes:
        """Read up to `max_bytes` before the first LF, decompressing based on the file extension."""
        codec_factory = self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            self._fs.getConf()
        )
        codec = codec_factory.getCodec(self._path)
        stream = self._fs.open(self._path)
        try:
            stream = codec.createInputStream(stream) if codec else stream
            buffer = b""
            while b"\n" not in buffer and (
                chunk := stream.readNBytes(
                    min(_LINE_CHUNK_BYTES, max_bytes - len(buffer))
                )
            ):
                buffer += chunk
            return buffer.partition(b"\n")[0]
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file."""
        temp_file = self._at(self._path.suffix(f".{uuid.uuid4().hex}.draft"))
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_file.move_to(self)

    def _at(self, path: JavaObject) -> Self:
        clone = copy(self)
        clone._path = path
        return clone
