"""Small-file I/O and folder listing on any Hadoop-compatible file system."""

import json
import uuid

from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Raised when another process wrote the same file first."""


class Folder:
    """A folder on a Hadoop file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._fs.makeQualified(hadoop_path).toString()

    def _child(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._fs.exists(self._child(name))

    def require(self) -> None:
        """Raise ``FileNotFoundError`` if this path does not exist."""
        if not self.exists(""):
            raise FileNotFoundError(f"there is nothing at {self.path}")

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        statuses = self._fs.globStatus(self._child(pattern)) or []
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(f.getPath().toString().split("/")[-depth:]) for f in statuses
        )

    def usage(self, name: str) -> tuple[int, int]:
        """Return the file count and total size in bytes under ``name``."""
        summary = self._fs.getContentSummary(self._child(name))
        return summary.getFileCount(), summary.getLength()

    def read_json(self, name: str) -> dict:
        """Read a file containing a single JSON object."""
        stream = self._fs.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: dict) -> None:
        """Create a JSON file atomically, raising ``ConcurrentWriteError`` if it already exists.

        Conflict detection is atomic only on file systems with atomic rename, such as HDFS.
        Elsewhere it relies on an existence check just before the rename.
        """
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode() + b"\n")
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._child(name)):
            self._fs.delete(temp_path, False)
            raise ConcurrentWriteError(
                f"{self.path}/{name} was written by another process"
            )

    def remove_own(self, name: str) -> None:
        """Recursively delete a uniquely named subfolder that the caller created in this run."""
        self._fs.delete(self._child(name), True)


class Journal:
    """Persistent state stored as versioned JSON files, where the highest version is current.

    Writes use optimistic concurrency control: each writer passes the version it last read, so if
    two writers read the same version, one of them fails.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._number = 0
        self._entry: dict = {}

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:010d}.json"

    def latest(self) -> tuple[int, dict]:
        """Return the latest ``(version, entry)``, or ``(0, {})`` if the journal is empty."""
        version, step = self._number, 1
        while step:
            if self._folder.exists(self._name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self._number:
            self._number, self._entry = version, self._folder.read_json(
                self._name(version)
            )
        return self._number, self._entry

    def append(self, entry: dict, after: int) -> int:
        """Write ``entry`` as version ``after + 1`` and return that version."""
        self._folder.create_json(self._name(after + 1), entry)
        return after + 1
