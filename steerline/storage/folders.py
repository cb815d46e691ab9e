"""File utilities for any Hadoop-compatible file system, and shared scratch folder management."""

import json
import tempfile
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


class Location:
    """A file or folder accessed through the Hadoop FileSystem API, with the same schemes and permissions as Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._fs.exists(self._path)

    def make_folder(self) -> "Location":
        """Create the folder and its parents, if they are missing."""
        self._fs.mkdirs(self._path)
        return self

    def names(self) -> list[str]:
        """List the names of the folder's direct children."""
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def glob(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to this folder, oldest first."""
        prefix = self.uri() + "/"
        matches = self._fs.globStatus((self / pattern)._path) or []
        sorted_by_mtime = sorted(
            (status.getModificationTime(), status.getPath().toString())
            for status in matches
        )
        return [path.removeprefix(prefix) for _, path in sorted_by_mtime]

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create a small text file atomically."""
        folder = self.path.rpartition("/")[0]
        temp_file = Location(self.spark, f"{folder}/.draft-{uuid.uuid4().hex}")
        stream = temp_file._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.publish_as(self)

    def publish_as(self, target: "Location") -> None:
        """Rename a fully written file or folder to ``target``, which must not exist yet."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(
                f"cannot publish {target.path}: another writer got there first"
            )


class OwnedFolder(Location):
    """A uniquely named folder created by this process. No other folders are ever deleted."""

    def __init__(self, parent: Location, prefix: str = ""):
        self.id = f"f{uuid.uuid4().hex[:20]}"
        super().__init__(parent.spark, f"{parent.path}/{prefix}{self.id}")
        self.make_folder()

    def discard(self) -> None:
        """Delete the folder immediately."""
        self._fs.delete(self._path, True)

    def discard_at_exit(self) -> None:
        """Delete the folder when the application exits."""
        self._fs.deleteOnExit(self._path)


class CommitLog:
    """A log of versioned JSON documents in which the highest version is current. Assumes a single writer at a time."""

    def __init__(self, folder: Location):
        self._folder = folder
        self._number = 0
        self._document = None

    def _entry(self, version: int) -> Location:
        return self._folder / f"{version:010d}.json"

    def latest(self) -> dict | None:
        """Return the latest document, using binary search because the folder may hold many entries."""
        step = 1
        while self._entry(self._number + step).exists():
            step *= 2
        if step > 1:
            candidates = range(self._number + 1, self._number + step)
            self._number += bisect_left(
                candidates, True, key=lambda version: not self._entry(version).exists()
            )
            self._document = json.loads(self._entry(self._number).read_text())
        return self._document

    def commit(self, document: dict) -> None:
        """Commit a document as the next version. Fails if another writer committed since :meth:`latest` was called."""
        text = json.dumps(document)
        self._entry(self._number + 1).publish_text(text)
        self._number += 1
        self._document = json.loads(text)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="steerline-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder under ``spark.checkpoint.dir``.

    It lasts until the application ends, or until the end of the :func:`scratch_scope` it is made in.
    """
    folder = OwnedFolder(Location(spark, _get_checkpoint_root(spark)), f"{label}-")
    if (scope := _SCOPE.get()) is None:
        folder.discard_at_exit()
    else:
        scope.callback(folder.discard)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this scope's scratch folders on exit, so that long-running streams do not fill the disk."""
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


def materialize(df: DataFrame, label: str = "table") -> DataFrame:
    """Truncate lineage by writing the DataFrame to shared storage, where it survives executor loss.

    The planner knows the size of the written table, so it broadcasts it only if it is small.
    """
    path = f"{create_scratch_folder(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
