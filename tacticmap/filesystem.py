"""File operations that Spark's writers do not provide, for any Hadoop-compatible file system."""

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

# Directories created by this process. Only these are ever deleted.
_owned_dirs: set[str] = set()


class FileEntry(NamedTuple):
    """A file or subdirectory in a directory listing."""

    name: str
    n_bytes: int


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._gateway = spark.sparkContext._gateway
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def entries(self, directory: str, prefix: str = "") -> list[FileEntry]:
        """List the directory entries whose names start with ``prefix``, sorted by name."""
        statuses = self._fs.listStatus(self._path(directory))
        listing = (
            FileEntry(status.getPath().getName(), status.getLen())
            for status in statuses
        )
        return sorted(entry for entry in listing if entry.name.startswith(prefix))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small UTF-8 file, which must not exist yet."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a small file, which must not exist yet."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def can_splice(self, directory: str) -> bool:
        """Return whether the file system supports native concatenation under ``directory``."""
        return self._fs.hasPathCapability(
            self._path(directory), "fs.capability.paths.concat"
        )

    def splice(self, part_paths: list[str]) -> str:
        """Concatenate files from one directory into a new file there, and return its path."""
        target = f"{parent_path(part_paths[0])}/{uuid4().hex}"
        sources = self._gateway.new_array(self._path, len(part_paths))
        sources[0 : len(part_paths)] = list(map(self._path, part_paths))
        self.write_bytes(target, b"")
        self._fs.concat(self._path(target), sources)
        return target

    def resolve(self, path: str) -> str:
        """Return the fully qualified form of an existing path, resolving any mount points."""
        return self._fs.resolvePath(self._path(path)).toString()

    def publish(self, source: str, target: str) -> None:
        """Rename a completed file or directory to its final path, which must not exist yet."""
        if self.exists(target):
            raise FileExistsError(target)
        destination = self._path(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"could not rename {source} to {target}")

    @contextmanager
    def draft(self, parent: str) -> Iterator[str]:
        """Yield a new staging path under ``parent`` that is hidden from readers.

        Any unpublished output is deleted when the context exits.
        """
        staging_dir = self.new_folder(parent, "_draft")
        try:
            yield f"{staging_dir}/output"
        finally:
            self.remove_if_own(staging_dir)

    def working_path(self, parent: str) -> str:
        """Return a new temporary path under ``parent`` that is deleted on application exit."""
        temp_dir = self.new_folder(parent, "tacticmap-work")
        self._fs.deleteOnExit(self._path(temp_dir))
        return f"{temp_dir}/rows"

    def new_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory under ``parent`` and return its path."""
        directory = f"{parent}/{prefix}-{uuid4().hex}"
        self._fs.mkdirs(self._path(directory))
        _owned_dirs.add(directory)
        return directory

    def remove_if_own(self, directory: str) -> bool:
        """Delete a directory if ``new_folder`` created it in this process; return True if so."""
        if directory not in _owned_dirs:
            return False
        self._fs.delete(self._path(directory), True)
        self._fs.cancelDeleteOnExit(self._path(directory))
        _owned_dirs.discard(directory)
        return True


def parent_path(path: str) -> str:
    """Return the parent directory of ``path``."""
    return posixpath.dirname(path.rstrip("/")) or "."
