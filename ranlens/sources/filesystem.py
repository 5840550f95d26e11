"""File system operations not provided by DataFrame readers and writers."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class HadoopPath:
    """A path on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._gateway = sc._gateway
        self._hadoop = sc._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(path)
        self._files = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def has_matches(self) -> bool:
        """Return whether this path, treated as a glob pattern, matches anything."""
        return bool(self._files.globStatus(self._path))

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching paths."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._path) or ()
        ]

    def create_temporary_folder(self) -> Callable[[], None]:
        """Create a directory that is deleted on application exit or by the returned callback."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

        def cleanup() -> None:
            self._files.delete(self._path, True)
            self._files.cancelDeleteOnExit(self._path)

        return cleanup

    def read_text(self, otherwise: str) -> str:
        """Return the file's contents, or ``otherwise`` if it does not exist."""
        if not self.exists():
            return otherwise
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        with self._replacement() as stream:
            stream.write(bytearray(content))

    def write_joined(self, patterns: Sequence[HadoopPath]) -> None:
        """Concatenate all matching files into this file, sorting each pattern's matches by name."""
        with self._replacement() as stream:
            for pattern in patterns:
                paths = (
                    status.getPath()
                    for status in pattern._files.globStatus(pattern._path)
                )
                for path in sorted(
                    paths, key=lambda path: _numeric_sort_key(path.getName())
                ):
                    with closing(pattern._files.open(path)) as part:
                        part.transferTo(stream)

    def take_over(self, source_path: str) -> None:
        """Atomically rename a fully written file on the same file system to this path."""
        source = self._hadoop.Path(source_path)
        self._files.mkdirs(self._path.getParent())
        if self._files.rename(source, self._path):
            return
        # HDFS and object stores require the OVERWRITE option to rename onto an existing file.
        options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        file_context = self._hadoop.FileContext.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        file_context.rename(source, self._path, options)

    @contextmanager
    def _replacement(self) -> Iterator[JavaObject]:
        """Yield an output stream to a sibling temp file that replaces this file on success."""
        if self._files.isDirectory(self._path):
            raise IsADirectoryError(self._path.toString())
        temp_path = self._hadoop.Path(
            self._path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        try:
            with closing(self._files.create(temp_path)) as stream:
                yield stream
            self.take_over(temp_path.toString())
        finally:
            self._files.delete(temp_path, False)


def _numeric_sort_key(name: str) -> tuple[int, str]:
    """Order by length first, so names that differ only in a number sort numerically."""
    return len(name), name
