from __future__ import annotations

import json
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64
from tokenizers import Tokenizer

from tablecast.llm import perfect_hash, tokens
from tablecast.llm.arrays import hash_longs
from tablecast.llm.token_store import open_store, read_tokens, write_tokens
from tablecast.llm.tokens import ID_TYPE, Vocabulary
from tests.llm.corpora import (
    reference_token_ids,
    edge_case_rows,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, to_pandas

TOKENIZER_FILE = "word_bpe_49k.json"
FRAGMENTS = [
    *"   \n\t.,'sA1é́  \x1c\x85Σİ世🙂",
    " the",
    " Éßàí",
    "'ll",
    "<|endoftext|>",
]


def as_bytes(ids):
    return np.array(ids, ID_TYPE).tobytes()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", TOKENIZER_FILE])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 500)
    encode = Vocabulary.load(name, end_id=7).encoder()
    rng = random.Random(0)
    assert encode.__name__ == "encode_by_word"
    for _ in range(5000):
        text = "".join(rng.choices(FRAGMENTS, k=rng.randrange(25)))
        assert encode(text.encode()) == as_bytes(
            [*reference_token_ids(name, text), 7]
        ), repr(text)


def test_encoder_falls_back_to_full_text_for_cross_word_normalizer():
    definition = json.loads(Vocabulary.load("byte_bpe_50k.json", 0).definition)
    definition["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "a b"},
        "content": "c",
    }
    expected = Tokenizer.from_str(json.dumps(definition)).encode("a b").ids
    assert Vocabulary(json.dumps(definition), 0).encoder()(b"a b") == as_bytes(
        [*expected, 0]
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", TOKENIZER_FILE])
def test_block_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 500)
    encode = Vocabulary.load(name, end_id=7).block_encoder()
    rng = random.Random(0)
    fragments = [*FRAGMENTS, *"\r\x00\x0b<\u0338\u2003\u3000\u212a", "<|ENDOFTEXT|>"]
    for count in [1] * 100 + [5000]:
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(count)
        ]
        ids, lengths = encode([text.encode() for text in texts])
        actual = [
            token_ids.tolist() for token_ids in np.split(ids, np.cumsum(lengths)[:-1])
        ]
        assert actual == [[*reference_token_ids(name, text), 7] for text in texts]
    assert [part.tolist() for part in encode([b"", b""])] == [[7, 7], [1, 1]]
    long_text = "à\x0bà " * 3000
    assert encode([long_text.encode()])[0].tolist() == [
        *reference_token_ids(name, long_text),
        7,
    ]


def test_each_word_is_looked_up_once_per_block(monkeypatch):
    lookups = []

    def record_lookup(cache, word):
        lookups.append(word)
        return dict.__getitem__(cache, word)

    monkeypatch.setattr(tokens._Memory, "__getitem__", record_lookup)
    Vocabulary.load(TOKENIZER_FILE, end_id=1).block_encoder()(
        [b" red, green, red"] * 1000
    )
    assert lookups == [b" red", b",", b" green"]


def test_block_encoder_falls_back_to_full_text_for_cross_word_normalizer():
    definition = json.loads(Vocabulary.load("byte_bpe_50k.json", 0).definition)
    definition["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "a b"},
        "content": "c",
    }
    (expected,) = Tokenizer.from_str(json.dumps(definition)).encode("a b").ids
    ids, lengths = Vocabulary(json.dumps(definition), 0).block_encoder()([b"a b", b""])
    assert (ids.tolist(), lengths.tolist()) == ([expected, 0, 0], [2, 1])


def test_hash_longs_matches_spark_xxhash64(spark):
    pdf = to_pandas(
        spark.range(-(2**62), 2**62, 2**57 - 1).withColumn("hash", xxhash64("id"))
    )
    assert hash_longs(pdf.id.to_numpy()).view(np.int64).tolist() == pdf["hash"].tolist()


@pytest.mark.parametrize("count", [1, 2, 3, 10, 30_000])
def test_perfect_hash_is_minimal(count):
    hashes = hash_longs(np.arange(count))
    pilots = perfect_hash.find_pilots(hashes)
    slots = perfect_hash.get_slot_indices(
        hashes, pilots[perfect_hash.get_bucket_indices(hashes, count)], count
    )
    assert sorted(slots) == list(range(count))


def test_edge_case_documents_round_trip(spark, odd_docs, tmp_path, as_if_large):
    path = str(tmp_path / "a store")
    docs_df = with_conflicting_columns(odd_docs, "origin", "shard", "ids")
    write_tokens(
        docs_df, path, Vocabulary.load(TOKENIZER_FILE, end_id=1), keys_per_part=8
    )
    token_stream, expected = [], {}
    for doc_id, text, *_ in sorted(
        edge_case_rows(), key=lambda row: (row[0] is not None, row[0])
    ):
        ids = [*reference_token_ids(TOKENIZER_FILE, text), 1]
        expected.setdefault(
            doc_id, (doc_id, len(token_stream), len(ids), as_bytes(ids))
        )
        token_stream += ids
    del expected[None]

    store = open_store(spark, path)
    Path(path, "shards", "ids-000000-of-a-lost-task.bin").write_bytes(b"\xff" * 64)
    shard_bytes = b"".join(
        Path(path, shard["file"]).read_bytes() for shard in store.shards.values()
    )
    assert np.frombuffer(shard_bytes, "<u2").tolist() == token_stream
    assert min(len(store.shards), len(store.parts)) > 1
    keys_df = odd_docs.select("doc_id").union(spark.range(1000, 1500))
    assert_rows_equal(read_tokens(keys_df, path), expected.values())
    assert all(
        as_bytes(store.get(doc_id)) == row[-1] for doc_id, row in expected.items()
    )
    assert store.get(1000) is None


def test_large_vocabulary_uses_32_bit_token_ids(spark, tmp_path):
    write_tokens(
        make_documents_df(spark, ["one"]),
        str(tmp_path),
        Vocabulary.load(TOKENIZER_FILE, 70_000),
    )
    assert open_store(spark, str(tmp_path)).get(0).tolist() == [
        *reference_token_ids(TOKENIZER_FILE, "one"),
        70_000,
    ]


def test_empty_store_has_no_keys_and_is_not_overwritten(odd_docs, no_docs, tmp_path):
    vocabulary = Vocabulary.load(TOKENIZER_FILE, 1)
    write_tokens(no_docs, str(tmp_path), vocabulary)
    assert read_tokens(odd_docs, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_tokens(odd_docs, str(tmp_path), vocabulary)
