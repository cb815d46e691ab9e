"""List and read folders with very many files on the executors.

Spark's file readers collect the status of every file on the driver and keep it there. Here the listing is a regular
DataFrame, and the driver only holds the folder names.
"""

import re
from collections.abc import Iterator, Sequence
from fnmatch import translate
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steerline.storage.folders import Location

# Target bytes per task, estimated cost in bytes of opening a file, and bytes buffered per output batch.
_TASK_BYTES = 64 << 20
_OPENING_BYTES = 16 << 10
_BATCH_BYTES = 4 << 20

# File names that Spark's readers ignore.
_HIDDEN_FILE_PATTERN = r"\A(\.|_[^=]*\z)|\._COPYING_\z"


def _encode_uri(folder: Location) -> str:
    return quote(folder.uri(), safe=":/@")


def is_pyarrow_supported(folder: Location) -> bool:
    """Return whether PyArrow supports the folder's file system, which the rest of this module requires."""
    try:
        FileSystem.from_uri(_encode_uri(folder))
    except (OSError, pa.ArrowException):
        return False
    return True


def _expand_braces(pattern: str) -> list[str]:
    """Expand the ``{a,b}`` alternatives in a glob into separate patterns."""
    if not (brace_match := re.search(r"\{([^{}]*)\}", pattern)):
        return [pattern]
    prefix = pattern[: brace_match.start()]
    suffix = pattern[brace_match.end() :]
    return [
        expanded
        for option in brace_match[1].split(",")
        for expanded in _expand_braces(prefix + option + suffix)
    ]


def list_files(folder: Location, names: Sequence[str], pattern: str = "*") -> DataFrame:
    """List ``path``, ``modificationTime`` and ``length`` of the files Spark would read from the named folder entries."""
    uri = folder.uri()
    encoded_uri = _encode_uri(folder)
    spark = folder.spark
    name_regex = re.compile(
        "|".join(
            translate(expanded.replace("[^", "[!"))
            for expanded in _expand_braces(pattern)
        )
    )

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(encoded_uri)
        for name in (name for batch in batches for name in batch["name"].to_pylist()):
            file_info = file_system.get_file_info(f"{root}/{name}")
            entries = (
                [file_info]
                if file_info.is_file
                else file_system.get_file_info(FileSelector(file_info.path))
            )
            files = [
                {
                    "path": uri + file.path.removeprefix(root),
                    "ns": file.mtime_ns,
                    "length": file.size,
                }
                for file in entries
                if file.is_file and file.size and name_regex.match(file.base_name)
            ]
            if files:
                yield pa.RecordBatch.from_pylist(files)

    names_df = spark.createDataFrame(pa.table({"name": pa.array(names, pa.string())}))
    listing_df = names_df.mapInArrow(list_entries, "path string, ns long, length long")
    visible_df = listing_df.filter(
        ~F.substring_index("path", "/", -1).rlike(_HIDDEN_FILE_PATTERN)
    )
    return visible_df.select(
        "path",
        F.timestamp_millis(F.expr("ns div 1000000")).alias("modificationTime"),
        "length",
    )


def estimate_read_tasks(listing_df: DataFrame) -> int:
    """Estimate the number of tasks needed to read the listed files with a bounded input size per task."""
    cost_bytes = listing_df.agg(F.sum(F.col("length") + _OPENING_BYTES)).first()[0] or 0
    return max(
        listing_df.sparkSession.sparkContext.defaultParallelism,
        cost_bytes // _TASK_BYTES,
    )


def with_content(listing_df: DataFrame, folder: Location, num_tasks: int) -> DataFrame:
    """Add each file's binary ``content`` to a batch or streaming listing of a folder."""
    uri = folder.uri()
    encoded_uri = _encode_uri(folder)
    batch_bytes = _BATCH_BYTES

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(encoded_uri)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, path in enumerate(batch["path"].to_pylist(), 1):
                with file_system.open_input_file(root + path.removeprefix(uri)) as file:
                    contents.append(file.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= batch_bytes or end == len(batch):
                    yield batch[end - len(contents) : end].append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    return listing_df.repartition(num_tasks, "path").mapInArrow(
        read_files, f"{listing_df.schema.toDDL()}, content binary"
    )
