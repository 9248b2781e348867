"""Writing single files under names of their own, which Spark's table writers cannot do."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_files(files: DataFrame, folder: str) -> int:
    """Write every row of ``files`` (``path`` below ``folder``, ``content``) as a file of exactly these bytes.

    Tasks write their own rows straight to the shared ``folder``; a repeated
    task writes the same bytes again. A null content gives an empty file.
    Returns the number of files.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        for batch in batches:
            for path, content in zip(*(c.to_pylist() for c in batch.columns)):
                target = f"{root}/{path}"
                store.create_dir(target.rpartition("/")[0], recursive=True)
                with store.open_output_stream(target) as out:
                    out.write(content or b"")
            yield pa.RecordBatch.from_pydict({"files": [batch.num_rows]})

    rows = files.select("path", F.col("content").cast("binary").alias("content"))
    return rows.mapInArrow(write, "files long").agg(F.coalesce(F.sum("files"), F.lit(0))).first()[0]
