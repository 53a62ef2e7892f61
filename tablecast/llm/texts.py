"""Utilities for computing text metrics and n-gram counts with NumPy in bounded-size blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.types import StructType

from tablecast.llm.arrays import KeyCounts, hash_longs, merge_key_counts

BLOCK_BYTES = 2**19
BLOCK_ROWS = 2**12
# A task flushes its partial counts to Spark once it has buffered this many.
MAX_BUFFERED_COUNTS = 2**20


def utf8(text: str) -> Column:
    """Cast the ``text`` column to binary, replacing nulls with empty bytes."""
    return coalesce(col(text).cast("binary"), lit(b""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def blocks(texts: pa.Array, scale: int = 1) -> Iterator[list[bytes]]:
    """Yield whole texts in order, in blocks of about ``scale`` times :data:`BLOCK_BYTES`."""
    block, size = [], 0
    for text in texts:
        block.append(text.as_py())
        size += len(block[-1])
        if size >= scale * BLOCK_BYTES or len(block) == scale * BLOCK_ROWS:
            yield block
            block, size = [], 0
    if block:
        yield block


def group_by_label(labels: pa.Array) -> Iterator[tuple[pa.Scalar, np.ndarray]]:
    """Yield each distinct label with its row indices. ``labels`` must not contain nulls."""
    for label in labels.unique():
        yield label, pc.indices_nonzero(pc.equal(labels, label)).to_numpy()


def iter_windows(lengths: list[int]) -> Iterator[tuple[int, int, np.ndarray]]:
    """Iterate over concatenated texts in windows, bounding memory use even for very large texts.

    Yields each window's start and stop offsets, and the text index of each position in it.
    """
    bounds = np.cumsum([0, *lengths])
    for start in range(0, bounds[-1], 2 * BLOCK_BYTES):
        stop = min(start + 2 * BLOCK_BYTES, bounds[-1])
        yield start, stop, np.repeat(
            np.arange(len(lengths)), np.diff(bounds.clip(start, stop))
        )


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and 64-bit hash of each word, splitting on ASCII whitespace."""
    words = [text.split() for text in texts]
    text_indices = np.repeat(np.arange(len(texts)), list(map(len, words)))
    hashes = map(xxhash.xxh3_64_intdigest, chain.from_iterable(words))
    return text_indices, np.fromiter(hashes, np.uint64, len(text_indices))


def hash_word_ngrams(
    text_indices: np.ndarray, words: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of each n-gram of ``length`` words within a single text."""
    count = max(len(words) - length + 1, 0)
    ngrams = words[:count]
    for offset in range(1, length):
        ngrams = hash_longs(ngrams) ^ words[offset : offset + count]
    starts = np.flatnonzero(text_indices[:count] == text_indices[length - 1 :])
    return starts, ngrams[starts]


def with_text_metrics(
    docs: DataFrame,
    text: str,
    compute_metrics: Callable[[list[bytes]], list],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute_metrics`` to each block of texts.

    Only the text column is sent to Python. Existing columns with the same names are replaced.
    """
    return_type = StructType.fromDDL(schema)
    names = return_type.names

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            pa.StructArray.from_arrays(compute_metrics(block), names)
            for block in blocks(texts)
        ]
        return pa.concat_arrays(results)

    metrics_col = unique_column_name(docs, "_measures")
    with_metrics = docs.withColumn(
        metrics_col, arrow_udf(process_batch, return_type)(utf8(text))
    )
    return with_metrics.withColumns(
        {name: col(metrics_col)[name] for name in names}
    ).drop(metrics_col)


def count_ngrams(
    docs: DataFrame,
    label: Column,
    text: str,
    extract_ngrams: Callable[[list[bytes]], Iterator[tuple[np.ndarray, np.ndarray]]],
) -> DataFrame:
    """Count n-grams per label, returning ``label``, ``gram`` and ``count`` columns.

    ``label`` must not be null. ``extract_ngrams`` yields arrays of text indices and 64-bit n-grams.
    Tasks pre-aggregate their counts, so frequent n-grams do not skew the shuffle.
    """

    def iter_partial_counts(texts: pa.Array) -> Iterator[KeyCounts]:
        buffer = []
        for _, ngrams in chain.from_iterable(map(extract_ngrams, blocks(texts))):
            buffer = [
                merge_key_counts([*buffer, np.unique(ngrams, return_counts=True)])
            ]
            if len(buffer[0][0]) >= MAX_BUFFERED_COUNTS:
                yield buffer.pop()
        yield from buffer

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value, rows in group_by_label(batch["label"]):
                for ngrams, counts in iter_partial_counts(batch["text"].take(rows)):
                    labels = pa.repeat(value, len(ngrams))
                    yield pa.record_batch(
                        {"label": labels, "gram": ngrams, "count": counts}
                    )

    labelled = docs.select(label.alias("label"), utf8(text).alias("text"))
    partial_counts = labelled.mapInArrow(
        count_partition, f"label {labelled.dtypes[0][1]}, gram long, count long"
    )
    return partial_counts.groupBy("label", "gram").agg(F.sum("count").alias("count"))
