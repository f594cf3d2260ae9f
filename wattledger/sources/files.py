"""File utilities for any file system accessible through the session's Hadoop configuration."""

import re
from itertools import count
from uuid import uuid4

from pyspark.sql import SparkSession

_HIDDEN_FILE_PATTERN = re.compile(
    r"(?!_SUCCESS$|\..*\.crc$)(_[^=]*|\..*|.*\._COPYING_)", re.DOTALL
)


class StoragePath:
    """A path on shared storage. Intended for folders and small metadata files, not table data."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = path
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._store = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._store.exists(self._path)

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching paths."""
        return [
            status.getPath().toString()
            for status in self._store.globStatus(self._path) or []
        ]

    def last_match(self) -> str | None:
        """Return the base name of the last glob match in sort order, or None if nothing matches."""
        statuses = self._store.globStatus(self._path)
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def depth(self) -> int:
        """Return the number of components in the fully qualified path."""
        return self._store.makeQualified(self._path).depth()

    def hidden_paths(self) -> list[str]:
        """Recursively list the relative paths under this folder that Spark's readers skip because of their names.

        The `_SUCCESS` markers and checksum files written by Spark itself are excluded.
        """
        hidden, parent_glob = [], self._text.rstrip("/")
        for depth in count(1):
            if StoragePath(self._spark, f"{parent_glob}/*").last_match() is None:
                return hidden
            for path in StoragePath(
                self._spark, f"{parent_glob}/{{_*,.*,*._COPYING_}}"
            ).matches():
                parts = path.split("/")[-depth:]
                if _HIDDEN_FILE_PATTERN.fullmatch(parts[-1]):
                    hidden.append("/".join(parts))
            parent_glob += "/*"

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._store.open(self._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. Raises `FileExistsError` if it already exists."""
        temp_path = self._path.suffix(f".{uuid4().hex}.unfinished")
        stream = self._store.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._store.rename(temp_path, self._path):
            raise FileExistsError(self._text)


class ManagedFolder(StoragePath):
    """A uniquely named folder owned by this process. This is the only path type that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = prefix + uuid4().hex
        self.path = f"{parent}/{self.name}"
        super().__init__(spark, self.path)

    def remove(self) -> None:
        """Recursively delete the folder."""
        self._store.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Register the folder for deletion when the Spark application exits."""
        self._store.mkdirs(self._path)
        self._store.deleteOnExit(self._path)
