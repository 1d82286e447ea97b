"""Helpers for building small document DataFrames. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import df_from_tuples

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

_SYLLABLES = (
    "an",
    "be",
    "ção",
    "do",
    "el",
    "fü",
    "gi",
    "ho",
    "in",
    "ju",
    "ka",
    "le",
    "mo",
    "nu",
)

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    row group point distance kept n_words statistics age digest deleted place range start size draw
    fold block member cell component_id length stream part side entry fork vector a b odd.name
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f",
    "a",
    "  two  spaces,   three ",
    "it's  we'll 'd\n\nDON'T...stop!?",
    "no break   and  em　\n wide\u0085 next\x1c \x1f sep",
    "漢字とかな。\n次の行 😀👍🏽 é, ÷. ×! Ω; я: 3.14, ½.",
    "nul\x00byte � <|endoftext|> x<|endoftext|>.  <|endoftext|> <s></s><unk>",
    "x" * 5_000,
    " " * 300 + "=" * 300,
]


def generate_text(seed: int, n_words: int, words_per_line: int = 12) -> str:
    """Generate lines of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    lines = (
        words[start : start + words_per_line]
        for start in range(0, n_words, words_per_line)
    )
    return "\n".join(" ".join(line).capitalize() + "." for line in lines)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters only."""
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if lower else text
    )


def make_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Build documents with one language and source, numbered from 0 unless ``ids`` is given."""
    id_text_pairs = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return df_from_tuples(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, "en", "web") for doc_id, text in id_text_pairs],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return df.select(
        "*", *(F.lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def has_intact_conflicting_columns(df: DataFrame) -> bool:
    """Return whether the first row still has the values set by ``with_conflicting_columns``."""
    first_row = df.first().asDict()
    return all(first_row[name] == f"my {name}" for name in CONFLICTING_COLUMN_NAMES)


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}
