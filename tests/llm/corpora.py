"""Small synthetic corpora for tests."""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelkeel.llm.corpus import SCHEMAS
from modelkeel.session import create_local_df

Rows = list[tuple[int | None, str | None]]

SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ne",
    "ru",
    "sta",
    "vé",
    "zü",
    "ño",
    "the",
    "pon",
    "qui",
    "dar",
    "fel",
]

# Column names that the operators use internally, for testing name collisions.
CLASHING_COLUMNS = (
    "count",
    "ids",
    "key",
    "kept",
    "length",
    "line",
    "pos",
    "rank",
    "score",
    "size",
    "spans",
    "start",
    "words",
    "bucket",
    "component_id",
    "n_lines",
    "dropped",
    "chosen",
    "quality",
    "_salt",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\v\f ",
    "a",
    "control \x01 characters\x01 \x01\x01 between words",
    "It's 12,345.6 o'clock;  they'LL   wait\n\n\n  here \r\n",
    "\x00\x00 nul\x00 \x1c\x1d \x85   x   y  z �",
    "ΣΟΦΟΣ İstanbul STRAẞE é ́x",
    "漢字かな交じり文、空白なし。" * 12,
    "🙂👍🏽 " * 30,
    "before<|endoftext|>after <|startoftext|>",
    "x" * 700,
    "x" * 650,
    "again " * 400,
    "again " * 90,
]


def generate_prose(seed: int, n_words: int, line_words: int = 12) -> str:
    """Generate text from random pseudo-words, with `line_words` words per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    lines = (
        " ".join(words[start : start + line_words])
        for start in range(0, n_words, line_words)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with `n_edits` randomly selected words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(5)}"
    return " ".join(words)


def make_edge_case_rows() -> Rows:
    """Build (doc_id, text) rows that cover edge cases.

    Includes exact and near duplicates, shared passages, unusual and long texts, and null, extreme and duplicate IDs.
    """
    original = generate_prose(1, 150)
    passage = generate_prose(2, 60)
    texts = [generate_prose(seed, 20 + 7 * seed) for seed in range(10, 30)]
    texts += [original] * 5 + [
        original.upper(),
        original.replace(" ", " \t"),
        f" {original}",
    ]
    texts += [replace_random_words(original, seed, 1 + seed % 5) for seed in range(15)]
    texts += [
        f"{generate_prose(seed, 30)}{sep}{passage}{sep}{generate_prose(-seed - 99, 9)}"
        for seed, sep in enumerate("\n \né", 40)
    ]
    texts += [*EDGE_CASE_TEXTS, None, "", generate_prose(3, 12_000) + passage]
    ids = random.Random(0).sample(range(-50, 500), len(texts))
    rows: Rows = list(zip(ids, texts, strict=True))
    return [
        *rows,
        *rows[:2],
        (ids[2], "A second text"),
        (None, original),
        (2**63 - 1, passage),
        (-(2**63), texts[5]),
    ]


def deduplicate_by_id(rows: Rows) -> dict[int, str]:
    """Map each non-null ID to its lexicographically greatest text, sorted by ID. Null text counts as empty."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns that collide with internal column names."""
    records = (
        {"doc_id": doc_id, "text": text, "n_chars": text and len(text) or 0}
        for doc_id, text in rows
    )
    extra_columns = (F.lit("extra").alias(name) for name in CLASHING_COLUMNS)
    return (
        create_local_df(spark, records, SCHEMAS["documents"])
        .select("*", *extra_columns)
        .coalesce(3)
    )


def sha256(content: str | bytes) -> str:
    """Return the SHA-256 hex digest of the content."""
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()
