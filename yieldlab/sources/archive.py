"""The log archive read straight from a directory tree.

Folders are listed and files are read inside tasks, so neither the driver nor
one task ever holds all paths, however large the archive is.
"""

from __future__ import annotations

from collections.abc import Iterator
from fnmatch import fnmatch

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldlab.schema import LOG_FILE_SCHEMA
from yieldlab.session import written

_ENTRIES = pa.schema([("path", pa.string()), ("modification_time", pa.timestamp("us", "UTC")),
                      ("length", pa.int64()), ("folder", pa.bool_())])
_FILES = pa.schema([*list(_ENTRIES)[:3], ("content", pa.binary())])
_TASK_BYTES, _BATCH_BYTES = 128 << 20, 16 << 20


def list_archive(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """``path, modification_time, length`` of every file under ``root``, empty ones included.

    Each pass lists the folders that the one before found, spread over tasks by
    name. ``glob`` filters base names (for example ``*.[tT][xX][tT]``). Names that
    start with ``_`` or ``.`` are skipped, as Spark's own readers do. Paths come
    without a scheme such as ``file:``.
    """
    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = FileSystem.from_uri(root)
        for batch in batches:
            for folder in batch.column("path").to_pylist():
                found = [i for i in store.get_file_info(FileSelector(folder or top)) if i.base_name[:1] not in ("_", ".")]
                rows = [(i.path, i.mtime, i.size, i.type == FileType.Directory) for i in found
                        if i.type == FileType.Directory or fnmatch(i.base_name, glob)]
                yield pa.RecordBatch.from_pylist([dict(zip(_ENTRIES.names, row)) for row in rows], schema=_ENTRIES)

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    folders, files = spark.createDataFrame([("",)], "path string"), None
    while files is None or not folders.isEmpty():
        entries = written(folders.select("path").repartition(tasks, "path").mapInArrow(
            visit, "path string, modification_time timestamp, length long, folder boolean"), "listing")
        here = entries.where("not folder").drop("folder")
        files = here if files is None else files.union(here)
        folders = entries.where("folder")
    return files


def read_archive(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Every file under ``root`` (see :func:`list_archive`) with its ``content``, in the shape of ``log_files``."""
    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = FileSystem.from_uri(root)
        for batch in batches:
            rows, size = [], 0
            for row in batch.to_pylist():
                with store.open_input_stream(row["path"]) as file:
                    rows.append(row | {"content": file.read()})
                size += len(rows[-1]["content"])
                if size >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema=_FILES)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema=_FILES)

    listing = list_archive(spark, root, glob)
    tasks = 1 + (listing.agg(F.sum("length")).first()[0] or 0) // _TASK_BYTES
    spread = max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    return listing.repartition(spread, "path").mapInArrow(load, LOG_FILE_SCHEMA)
