"""Pack documents into fixed-length training sequences with minimal padding.

Only the histogram of chunk lengths is collected to the driver. The layouts planned from it assign a
slot to the n-th chunk of each length, so a chunk's position can be derived from its rank.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablecast.llm.patterns import Layout, plan_layouts
from tablecast.llm.texts import blocks, unique_column_name, utf8
from tablecast.llm.tokens import ID_TYPE, Vocabulary, worker_encoder
from tablecast.operators.ordering import with_row_number
from tablecast.sources.literals import literal_table
from tablecast.sources.schemas import InputError
from tablecast.sources.scratch import materialize

CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOT_SCHEMA = "length long, first_rank long, pieces long, each long, first_sequence long, offset long"


def tokenize_and_chunk(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each text in full and split it into chunks of at most ``capacity`` tokens.

    The output follows :data:`CHUNK_SCHEMA`. Only a document's first chunk can be partial. ``start``
    is the chunk's token offset in the document. A null or empty text produces one chunk with only
    the end token. Each row is treated as a separate document, even if its key is null or
    duplicated, and other columns are ignored.
    """
    encode = worker_encoder(docs.sparkSession, vocabulary)
    schema = to_arrow_schema(StructType.fromDDL(CHUNK_SCHEMA))
    bytes_per_token = ID_TYPE.itemsize

    def chunk_document(doc_id: int | None, token_ids: bytes) -> Iterator[tuple]:
        num_tokens = len(token_ids) // bytes_per_token
        stops = range((num_tokens - 1) % capacity + 1, num_tokens + 1, capacity)
        for chunk_index, (start, stop) in enumerate(zip([0, *stops], stops)):
            yield doc_id, chunk_index, start, stop - start, token_ids[
                start * bytes_per_token : stop * bytes_per_token
            ]

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = iter(batch["key"].to_pylist())
            for texts in blocks(batch["text"]):
                rows = [
                    row
                    for text in texts
                    for row in chunk_document(next(keys), encode(text))
                ]
                yield pa.record_batch(list(zip(*rows)), schema)

    texts = docs.select(col(key).cast("long").alias("key"), utf8(text).alias("text"))
    return texts.mapInArrow(chunk_batches, CHUNK_SCHEMA)


def _length_histogram(chunks: DataFrame, capacity: int) -> np.ndarray:
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(chunks.groupBy(valid_length).count().collect())
    if None in counts:
        raise InputError(
            f"{counts[None]} pieces have no length between 1 and {capacity}"
        )
    return np.array([counts.get(length, 0) for length in range(capacity + 1)], np.int64)


def _slots(layouts: Sequence[Layout], histogram: np.ndarray) -> Iterator[tuple]:
    """Yield a :data:`_SLOT_SCHEMA` row with the chunk rank range for each layout and length."""
    next_rank = (np.cumsum(histogram) - histogram).tolist()
    sequence_id = 0
    for chunk_counts, repeats in layouts:
        offset = 0
        for length, per_sequence in chunk_counts.items():
            yield length, next_rank[
                length
            ], per_sequence * repeats, per_sequence, sequence_id, offset
            next_rank[length] += per_sequence * repeats
            offset += per_sequence * length
        sequence_id += repeats


def pack(
    chunks: DataFrame, capacity: int, key_cols: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Pack chunks into sequences by ``length``, adding or replacing ``sequence_id`` and ``offset``.

    Sequences are numbered from 0, have no gaps and hold at most ``capacity`` tokens. Chunks of equal
    length are assigned in order of a hash of ``key_cols``, and a heavily skewed length is still
    distributed across many tasks. Duplicate rows each get their own position. A null or
    out-of-range length raises :class:`InputError`, and empty input produces empty output.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"))
    histogram = _length_histogram(chunks, capacity)
    # The number of layouts, and hence this table's size, is bounded by the capacity alone.
    slots = literal_table(
        chunks.sparkSession, _slots(plan_layouts(histogram), histogram), _SLOT_SCHEMA
    )

    rank_col = unique_column_name(chunks, "_rank")
    slot_col = unique_column_name(chunks, "_slot")
    wrapped = chunks.select(
        struct("*").alias("row"), "length", xxhash64(*key_cols).alias("turn")
    )
    ranked = with_row_number(wrapped, ["length", "turn"], rank_col).select(
        "row.*", rank_col
    )
    slot = col(slot_col)
    index_in_slot = col(rank_col) - slot.first_rank
    join_condition = (
        (col("length") == slot.length)
        & (index_in_slot >= 0)
        & (index_in_slot < slot.pieces)
    )
    assigned = ranked.join(
        broadcast(slots.select(struct("*").alias(slot_col))), join_condition
    )
    return assigned.withColumns(
        {
            "sequence_id": slot.first_sequence
            + call_function("div", index_in_slot, slot.each),
            "offset": slot.offset + index_in_slot % slot.each * slot.length,
        }
    ).drop(rank_col, slot_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed :data:`CHUNK_SCHEMA` rows into one row per sequence.

    Each row has ``sequence_id``, ``ids``, ``doc_ids`` and ``offsets``.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select("sequence_id", token_ids, "parts.doc_id", "parts.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )
