"""Store token ids in raw binary shards with constant-time lookup by document key.

A store is a directory with the following layout:

- ``shards/*.bin`` contain only little-endian token ids, 16-bit if the vocabulary allows. Documents
  are sorted by ascending key across shards.
- ``index/*.mph`` are the index files, hash-partitioned by key. Each contains the pilots of a
  minimal perfect hash followed by one :data:`SLOT_DTYPE` record per key.
- ``store.json`` is the manifest of shard and index files. It is written last, so a store without
  it is incomplete.

A slot's fingerprint is the key's ``xxhash64``. This hash is collision-free for longs, so missing
keys are always detected.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, struct, xxhash64

from tablecast.llm import perfect_hash
from tablecast.llm.arrays import hash_longs, find_runs
from tablecast.llm.storage import attempt_file_name, create_file, open_file
from tablecast.llm.texts import blocks, utf8
from tablecast.llm.tokens import ID_TYPE, Vocabulary, cache_encoder_per_worker
from tablecast.sources.files import Folder
from tablecast.sources.scratch import materialize

MANIFEST_FILE = "store.json"
KEYS_PER_PART = 250_000
# Offsets and lengths are measured in tokens.
SLOT_DTYPE = np.dtype(
    [("fingerprint", "<i8"), ("shard", "<u4"), ("length", "<u4"), ("offset", "<u8")]
)

_LOCATION_SCHEMA = "doc_id long, shard long, offset long, n_tokens long"
_IDS_PER_BATCH = 2**21
# Larger blocks have a higher share of repeated words, which the encoder deduplicates.
_BLOCK_SCALE = 4


@dataclass(frozen=True)
class StoreFiles:
    """Token store metadata and reader, usable from any process.

    ``parts`` and ``shards`` are keyed by index partition number and shard number respectively.
    """

    folder: str
    id_type: str
    part_count: int
    parts: dict[str, dict]
    shards: dict[str, dict]

    def locate(self, partition: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``keys`` in an index partition and return the matching keys and their slots.

        Small lookups use two point reads per key. Larger ones read the entire partition.
        """
        if str(partition) not in self.parts:
            return keys[:0], np.empty(0, SLOT_DTYPE)
        file_name = self.parts[str(partition)]["file"]
        key_count = self.parts[str(partition)]["keys"]
        hashes = hash_longs(keys).view(np.int64)
        with open_file(self.folder, file_name) as file:

            def read_items(
                dtype: np.dtype, start: int, length: int, indices: np.ndarray
            ) -> np.ndarray:
                item_size = dtype.itemsize
                if len(indices) > 16:
                    return np.frombuffer(
                        file.read_at(length * item_size, start), dtype
                    )[indices]
                items = [
                    file.read_at(item_size, start + i * item_size)
                    for i in indices.tolist()
                ]
                return np.frombuffer(b"".join(items), dtype)

            pilot_dtype = perfect_hash.PILOT_TYPE
            bucket_count = perfect_hash.bucket_count(key_count)
            pilots = read_items(
                pilot_dtype,
                0,
                bucket_count,
                perfect_hash.get_bucket_indices(hashes, key_count),
            )
            slot_indices = perfect_hash.get_slot_indices(hashes, pilots, key_count)
            slots = read_items(
                SLOT_DTYPE, bucket_count * pilot_dtype.itemsize, key_count, slot_indices
            )
        is_match = slots["fingerprint"] == hashes
        return keys[is_match], slots[is_match]

    def payloads(
        self, shard: int, offsets: list[int], lengths: list[int]
    ) -> list[np.ndarray]:
        """Read ranges of token ids from a shard, coalescing adjacent documents into one read."""
        item_size = np.dtype(self.id_type).itemsize
        token_arrays = []
        gaps = np.subtract(offsets, np.cumsum(lengths) - lengths)
        with open_file(self.folder, self.shards[str(shard)]["file"]) as file:
            for start, count in zip(*find_runs(gaps)):
                ends = np.cumsum(lengths[start : start + count])
                buffer = file.read_at(
                    int(ends[-1]) * item_size, offsets[start] * item_size
                )
                token_arrays += np.split(
                    np.frombuffer(buffer, self.id_type, ends[-1]), ends[:-1]
                )
        return token_arrays

    def get(self, key: int) -> np.ndarray | None:
        """Return a document's token ids, or None if missing, in up to three reads without Spark."""
        keys = np.array([key], np.int64)
        _, slots = self.locate(
            int(hash_longs(keys).view(np.int64)[0]) % self.part_count, keys
        )
        for _, shard, length, offset in slots.tolist():
            return self.payloads(shard, [offset], [length])[0]
        return None


def _write_shards(
    texts: DataFrame, folder_uri: str, vocabulary: Vocabulary, id_type: str
) -> DataFrame:
    encode = cache_encoder_per_worker(texts.sparkSession, vocabulary.block_encoder)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        file_name = attempt_file_name("shards/ids", ".bin")
        tokens_written = 0
        with create_file(folder_uri, file_name) as file:
            for batch in chain([first_batch], batches):
                token_counts = []
                for ids, block_counts in map(
                    encode, blocks(batch["text"], _BLOCK_SCALE)
                ):
                    file.write(ids.astype(id_type).tobytes())
                    token_counts.append(block_counts)
                lengths = np.concatenate(token_counts)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "shard": np.full(len(batch), TaskContext.get().partitionId()),
                        "offset": tokens_written + np.cumsum(lengths) - lengths,
                        "n_tokens": lengths,
                        "file": pa.repeat(file_name, len(batch)),
                    }
                )
                tokens_written += lengths.sum()

    # The text hash and source partition id spread skewed keys across shards.
    sort_keys = ["doc_id", xxhash64("text"), "origin"]
    partitioned = texts.withColumn("origin", spark_partition_id()).repartitionByRange(
        *sort_keys
    )
    sorted_texts = partitioned.sortWithinPartitions(*sort_keys).drop("origin")
    return materialize(
        sorted_texts.mapInArrow(write_shard, f"{_LOCATION_SCHEMA}, file string")
    )


def _group_by_partition(df: DataFrame, partition_count: int):
    return df.groupBy(pmod(xxhash64("doc_id"), lit(partition_count)).alias("part"))


def _write_index(
    locations: DataFrame, folder_uri: str, partition_count: int
) -> dict[str, dict]:
    def write_partition(group_key: tuple, entries: pa.Table) -> pa.Table:
        hashes = hash_longs(entries["doc_id"].to_numpy()).view(np.int64)
        pilots = perfect_hash.find_pilots(hashes)
        key_pilots = pilots[perfect_hash.get_bucket_indices(hashes, len(entries))]
        slot_indices = perfect_hash.get_slot_indices(hashes, key_pilots, len(entries))
        slots = np.empty(len(entries), SLOT_DTYPE)
        columns = entries.select(["shard", "n_tokens", "offset"])
        for field, values in zip(SLOT_DTYPE.names, [hashes, *columns]):
            slots[field][slot_indices] = values
        file_name = attempt_file_name("index/keys", ".mph")
        with create_file(folder_uri, file_name) as file:
            file.write(pilots.tobytes() + slots.tobytes())
        return pa.table(
            {
                "part": [group_key[0].as_py()],
                "file": [file_name],
                "keys": [len(entries)],
            }
        )

    first_location = F.min(struct("shard", "offset", "n_tokens")).alias("first")
    deduplicated = (
        locations.where("doc_id IS NOT NULL").groupBy("doc_id").agg(first_location)
    )
    partitions = _group_by_partition(
        deduplicated.select("doc_id", "first.*"), partition_count
    )
    index_files = partitions.applyInArrow(
        write_partition, "part long, file string, keys long"
    ).collect()
    return {
        str(partition): {"file": file, "keys": key_count}
        for partition, file, key_count in sorted(index_files)
    }


def write_tokens(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    *,
    key: str = "doc_id",
    text: str = "text",
    keys_per_part: int = KEYS_PER_PART,
) -> None:
    """Tokenize each text in full into a new store at ``path``, one shard per shuffle partition.

    Null and empty texts are stored as just the end-of-document id. Every row is written, but only
    the first row of a duplicate key is indexed. Rows with a null key sort first and cannot be
    looked up. Other columns are ignored, and empty input produces an empty store.
    """
    folder = Folder(docs.sparkSession, path)
    if folder.has(MANIFEST_FILE):
        raise FileExistsError(f"{path} holds a token store already")
    id_type = "<u2" if vocabulary.largest_id() < 2**16 else "<u4"
    texts = docs.select(col(key).cast("long").alias("doc_id"), utf8(text).alias("text"))
    locations = _write_shards(texts, folder.uri(), vocabulary, id_type)

    shards, start, doc_count = {}, 0, 0
    shard_stats = locations.groupBy("shard", "file").agg(
        F.sum("n_tokens"), F.count("*")
    )
    for shard, file, token_count, row_count in sorted(shard_stats.collect()):
        shards[str(shard)] = {
            "file": file,
            "start": start,
            "tokens": token_count,
            "documents": row_count,
        }
        start = start + token_count
        doc_count = doc_count + row_count
    partition_count = max(math.ceil(doc_count / keys_per_part), 1)
    partitions = _write_index(locations, folder.uri(), partition_count)
    manifest = asdict(
        StoreFiles(folder.uri(), id_type, partition_count, partitions, shards)
    )
    del manifest["folder"]
    folder.create_text(MANIFEST_FILE, json.dumps(manifest))


def open_store(spark: SparkSession, path: str) -> StoreFiles:
    """Open the completed token store at ``path`` by loading its manifest."""
    folder = Folder(spark, path)
    return StoreFiles(folder.uri(), **json.loads(folder.read_text(MANIFEST_FILE)))


def read_tokens(keys: DataFrame, path: str, *, key: str = "doc_id") -> DataFrame:
    """Look up ``keys`` in the store and return ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. Null and missing keys are skipped, and
    duplicate keys produce a single row.
    """
    store = open_store(keys.sparkSession, path)

    def locate_keys(group_key: tuple, group: pa.Table) -> pa.Table:
        matched_keys, slots = store.locate(
            group_key[0].as_py(), group["doc_id"].to_numpy()
        )
        fields = [
            slots[field].astype(np.int64) for field in ("shard", "offset", "length")
        ]
        return pa.table(
            [matched_keys, *fields], ["doc_id", "shard", "offset", "n_tokens"]
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, shards, offsets, lengths = (
                column.to_numpy() for column in batch.columns
            )
            for run_start, run_length in zip(
                *find_runs(shards, np.cumsum(lengths) // _IDS_PER_BATCH)
            ):
                rows = slice(run_start, run_start + run_length)
                shard = shards[run_start]
                token_arrays = store.payloads(
                    shard, offsets[rows].tolist(), lengths[rows].tolist()
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[rows],
                        "start": store.shards[str(shard)]["start"] + offsets[rows],
                        "n_tokens": lengths[rows],
                        "ids": [ids.astype(ID_TYPE).tobytes() for ids in token_arrays],
                    }
                )

    lookup_keys = keys.select(col(key).cast("long").alias("doc_id")).dropna().distinct()
    locations = materialize(
        _group_by_partition(lookup_keys, store.part_count).applyInArrow(
            locate_keys, _LOCATION_SCHEMA
        )
    )
    sorted_locations = locations.repartitionByRange(
        "shard", "offset"
    ).sortWithinPartitions("shard", "offset")
    return sorted_locations.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )
