"""Synthetic text in two artificial languages, plus edge-case rows every operator must handle."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tablecast.sources.literals import literal_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "aa": ["ta", "lo", "mi", "ren", "sa", "no", "tel", "ia"],
    "bb": ["krü", "zug", "pf", "ök", "bch", "wy", "dß", "ux"],
}


def generate_text(seed: int, words: int = 80, lang: str = "aa") -> str:
    """Generate reproducible random text in the given synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty, very long and duplicate texts, and duplicate rows."""
    rows = [
        (n, generate_text(n, lang=lang), lang, f"src{n % 3}")
        for n, lang in enumerate(["aa", "bb"] * 10)
    ]
    return [
        *rows,
        rows[0],
        (20, None, "aa", "src0"),
        (21, "", "aa", "src0"),
        (22, " \t\r\n\x0b\x0c ", "bb", "src1"),
        (23, "12 + 34 = 46", "aa", None),
        (24, generate_text(24), None, "src1"),
        (25, generate_text(25, words=40_000), "aa", "src2"),
        (26, generate_text(2), "aa", "src2"),
        (27, "Été İstanbul ΟΔΟΣ 世界 🙂 no break \x00 é\x1c x", "bb", "src0"),
        (28, "A line\r\n\nA line\r\n  \n  \nA line\n#*$%&|<> one", "aa", "src0"),
        (-(2**63), "one", "aa", "src0"),
        (None, generate_text(29), "aa", "src0"),
    ]


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None], lang: str = "aa"
) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return literal_table(
        spark,
        [(doc_id, text, lang, "src0") for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's internal or output columns."""
    return df.withColumns({name: lit("mine") for name in names})


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    """Encode the full text with the tokenizers library and return its token IDs."""
    return _load_tokenizer(name).encode(text or "", add_special_tokens=False).ids
