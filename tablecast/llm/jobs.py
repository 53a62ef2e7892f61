"""Full-table jobs for each corpus operator, with the signature ``(spark, input_dir)``.

The input directory contains these Parquet tables: ``documents`` (doc_id, text, lang, source),
``labels`` (doc_id, quality), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, format_string, lit, when

from tablecast.llm.capture_index import build_capture_histories
from tablecast.llm.classifier import classify, fit_classifier
from tablecast.llm.language import fit_profiles, identify_language
from tablecast.llm.licenses import scan_licenses
from tablecast.llm.mixing import Level, Recipe, mix, word_count
from tablecast.llm.neighbours import NeighbourSearch
from tablecast.llm.packing import assemble_sequences, tokenize_and_chunk, pack
from tablecast.llm.quality_rules import apply_quality_rules
from tablecast.llm.simhash import group_near_duplicates
from tablecast.llm.token_store import read_tokens, write_tokens
from tablecast.llm.tokens import Vocabulary
from tablecast.llm.warc import read_archives, write_archives
from tablecast.sources.scratch import scratch_path

__all__ = [
    "archived_pages",
    "language_predictions",
    "license_findings",
    "near_duplicate_groups",
    "nearest_embeddings",
    "packed_pieces",
    "perplexity_verdicts",
    "quality_scores",
    "source_mixture",
    "stored_tokens",
]

SEQUENCE_LENGTH = 2048
MIN_QUALITY_SCORE = 0.7

# Default mixture: the sources in each domain, and the domain and language weights.
DOMAINS = {
    "web": [f"src{number}" for number in range(0, 10)],
    "books": [f"src{number}" for number in range(10, 15)],
    "science": [f"src{number}" for number in range(15, 20)],
}
RECIPE = Recipe(
    levels=(
        Level("domain", {"web": 50, "books": 25, "science": 25}, default=5),
        Level("lang", {"en": 55, "de": 15, "fr": 15, "es": 15}, default=5),
        Level("source"),
    ),
    max_epochs=2,
)


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``input_dir``."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def _in_fold(fold: int, folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % folds == fold


def with_languages(docs: DataFrame) -> DataFrame:
    """Add ``lang_pred`` and ``score``, excluding a 20% ``held_out`` split from training."""
    held_out = _in_fold(0, 5)
    profiles = fit_profiles(docs.where(~held_out))
    return identify_language(docs.withColumn("held_out", held_out), profiles)


def with_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``score`` and ``predicted``, excluding a 25% ``held_out`` split from training."""
    held_out = _in_fold(2, 4)
    model = fit_classifier(docs, labels.where(~held_out), "quality")
    scored = classify(docs.withColumn("held_out", held_out), model)
    return scored.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def build_mixture(
    docs: DataFrame,
    recipe: Recipe = RECIPE,
    domains: Mapping[str, Sequence[str]] = DOMAINS,
) -> DataFrame:
    """Build the data mixture defined by ``recipe``.

    Adds ``domain`` ("other" for unlisted sources), ``n_tokens`` (a word count) and ``epoch``.
    """
    cases = [
        when(col("source").isin(*sources), name) for name, sources in domains.items()
    ]
    columns = {"domain": coalesce(*cases, lit("other")), "n_tokens": word_count("text")}
    return mix(docs.withColumns(columns), recipe)


def _chunk_documents(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    vocabulary = Vocabulary.load("byte_bpe_50k.json", end_id=0, folder=tokenizer_dir)
    return tokenize_and_chunk(docs, vocabulary, SEQUENCE_LENGTH)


def build_placements(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each chunk's position in the packed sequences, with a checksum of its token ids."""
    chunks = _chunk_documents(docs, tokenizer_dir)
    return pack(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def sequences_of(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the packed sequences described by :func:`build_placements`, with their token ids."""
    return assemble_sequences(
        pack(_chunk_documents(docs, tokenizer_dir), SEQUENCE_LENGTH)
    )


def source_mixture(
    spark: SparkSession, input_dir: str, *, recipe: Recipe = RECIPE
) -> DataFrame:
    """Sample documents to the target mixture weights, returning one row per document and epoch."""
    mixed = build_mixture(read_table(spark, input_dir, "documents"), recipe)
    return mixed.select("doc_id", "domain", "lang", "source", "epoch", "n_tokens")


def perplexity_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply the length, repetition and per-language perplexity rules to each document."""
    return apply_quality_rules(read_table(spark, input_dir, "documents"))


def language_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% for evaluation."""
    predictions = with_languages(read_table(spark, input_dir, "documents"))
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def license_findings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect license mentions and notices in each document."""
    return scan_licenses(read_table(spark, input_dir, "documents"))


def nearest_embeddings(
    spark: SparkSession, input_dir: str, *, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the ``k`` nearest neighbours of embeddings whose id is a multiple of ``query_every``."""
    vectors = read_table(spark, input_dir, "embeddings")
    return NeighbourSearch(vectors).nearest(
        vectors.where(col("vec_id") % query_every == 0), k
    )


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, input_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train a quality classifier on the labels, holding out 25%, and score each document."""
    docs, labels = (
        read_table(spark, input_dir, name) for name in ("documents", "labels")
    )
    return with_quality(docs, labels).select("doc_id", "held_out", "score", "predicted")


def packed_pieces(
    spark: SparkSession, input_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each chunk's position."""
    return build_placements(read_table(spark, input_dir, "documents"), tokenizer_dir)


def archived_pages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC archives, read them back, and merge their captures into one index."""
    path = output_dir or scratch_path(spark, "archives")
    write_archives(read_table(spark, input_dir, "pages"), path)
    index = build_capture_histories(read_archives(spark, path, payloads=False))
    record_cols = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return index.select(*record_cols, "url_key", "capture_no", "history_no")


def stored_tokens(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, read them back by key, and checksum the token ids."""
    docs = read_table(spark, input_dir, "documents")
    path = output_dir or scratch_path(spark, "ids")
    write_tokens(
        docs, path, Vocabulary.load("word_bpe_49k.json", end_id=1, folder=tokenizer_dir)
    )
    return read_tokens(docs, path).withColumn("ids_crc32", crc32("ids")).drop("ids")
