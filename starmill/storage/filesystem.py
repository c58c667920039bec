"""Basic file operations for any Hadoop-compatible file system."""

import re
import uuid

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob characters in a path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class FileSystem:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())
        self._own_folders: set[str] = set()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted, fully qualified paths that match a glob pattern."""
        return sorted(
            status.getPath().toString()
            for status in self._fs.globStatus(self._path(pattern)) or ()
        )

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, path: str, content: bytes) -> None:
        """Create a small file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(path) or not self._fs.rename(temp_path, self._path(path)):
            self._fs.delete(temp_path, False)
            raise FileExistsError(path)

    def rename(self, path: str, new_path: str) -> None:
        if not self._fs.rename(self._path(path), self._path(new_path)):
            raise OSError(f"{path} could not be renamed to {new_path}")

    def new_folder(self, parent: str, prefix: str) -> str:
        """Generate a unique folder path under ``parent``. Only these paths can be deleted with ``discard``."""
        folder = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._own_folders.add(folder)
        return folder

    def new_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a unique folder under ``parent`` that is deleted when the application exits."""
        folder = self.new_folder(parent, prefix)
        self._fs.mkdirs(self._path(folder))
        self._fs.deleteOnExit(self._path(folder))
        return folder

    def discard(self, folder: str) -> None:
        """Delete a folder that this instance allocated with ``new_folder``. Any other path is ignored."""
        if folder in self._own_folders:
            self._fs.delete(self._path(folder), True)
            self._own_folders.discard(folder)
