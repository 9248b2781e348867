"""Encoding of whole corpora: token ids and the text they decode to, one row per document."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from yieldlab.llm.bpe import load_tokenizer


def encode_documents(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian unsigned 32-bit integers) and the ``decoded`` text of every row.

    A map without a shuffle. A null or empty text has no ids and decodes to an
    empty text; repeated rows are encoded once each.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [tokenizer.encode(t.as_py()) for t in part["text"]]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(ids, pa.binary()), pa.array(map(tokenizer.decode, ids), pa.string())],
                    names=["doc_id", "ids", "decoded"])

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary, decoded string")
