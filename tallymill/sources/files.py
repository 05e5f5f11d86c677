"""File and directory utilities for any file system that Spark is configured to access."""

import re
from typing import Any

from pyspark.sql import SparkSession

# Spark readers skip files whose names start with these prefixes.
HIDDEN_PREFIXES = ("_", ".")

_UTF8 = "UTF-8"


def as_pattern(location: str) -> str:
    """Escape glob characters in `location`, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"[*?\[\]{}]", r"\\\g<0>", location)


class Folder:
    """A directory on local disk, HDFS or an object store. Paths are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self.location = str(location).rstrip("/")
        self._system = self._path("").getFileSystem(spark._jsc.hadoopConfiguration())

    def locate(self, path: str) -> str:
        """Return the full location of `path` for Spark readers and writers."""
        return f"{self.location}/{path}" if path else self.location

    def uri(self, path: str = "") -> str:
        """Return the fully qualified URI. A catalog would resolve a relative path against its own directory."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str = "") -> bool:
        return self._system.exists(self._path(path))

    def size(self, path: str = "") -> int:
        """Return the total size of `path` in bytes, including subdirectories."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def largest_file(self, path: str) -> int:
        """Return the size in bytes of the file at `path`, or of the largest file directly under it."""
        return max(
            (
                entry.getLen()
                for entry in self._system.listStatus(self._path(path))
                if entry.isFile()
            ),
            default=0,
        )

    def children(self, path: str = "") -> dict[str, bool]:
        """Map the name of each entry directly under `path` to whether it is a directory."""
        if not self.exists(path):
            return {}
        listing = self._system.listStatus(self._path(path))
        return {entry.getPath().getName(): entry.isDirectory() for entry in listing}

    def data_files(self, path: str = "") -> list[str]:
        """Return the sorted names of the files directly under `path` that Spark would read."""
        return sorted(
            name
            for name, is_dir in self.children(path).items()
            if not is_dir and not name.startswith(HIDDEN_PREFIXES)
        )

    def scanned_files(self) -> dict[str | None, str]:
        """Map each data file name to its `_metadata.file_path`. If this location is a file, its key is None."""
        names = (
            self.data_files()
            if self._system.getFileStatus(self._path("")).isDirectory()
            else [None]
        )
        return {
            name: self._path_class(self.uri(name or "")).toUri().toString()
            for name in names
        }

    def first_line(self, path: str) -> str:
        """Return the first line of a UTF-8 file, or an empty string if the file is empty."""
        stream = self._system.open(self._path(path))
        try:
            reader = getattr(self._jvm, "java.io.InputStreamReader")(stream, _UTF8)
            return getattr(self._jvm, "java.io.BufferedReader")(reader).readLine() or ""
        finally:
            stream.close()

    def line_end(self, path: str) -> str:
        """Detect the line ending from the first line of a UTF-8 file, defaulting to LF."""
        stream = self._system.open(self._path(path))
        try:
            return (
                getattr(self._jvm, "java.util.Scanner")(
                    stream, _UTF8
                ).findWithinHorizon(r"\r\n?|\n", 0)
                or "\n"
            )
        finally:
            stream.close()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def make_empty_file(self, path: str) -> None:
        self._system.createNewFile(self._path(path))

    def move(self, source: str, destination: str) -> None:
        """Move a file or directory to a path that does not exist yet."""
        if self.exists(destination):
            raise FileExistsError(self.locate(destination))
        target = self._path(destination)
        self._system.mkdirs(target.getParent())
        if not self._system.rename(self._path(source), target):
            raise OSError(
                f"Could not move {self.locate(source)} to {self.locate(destination)}"
            )

    def copy_out(self, path: str, location: str) -> None:
        """Copy a file or directory to a new location on any file system."""
        target = Folder(self._spark, location)
        copy = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").copy
        copy(
            self._system,
            self._path(path),
            target._system,
            target._path(""),
            False,
            False,
            self._system.getConf(),
        )

    def _path(self, path: str) -> Any:
        return self._path_class(self.locate(path))
