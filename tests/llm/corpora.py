"""Small synthetic corpora and pure-Python reference implementations for testing the operators."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\x0b\x0c",
    "\n\n",
    "one",
    "ONE",
    "one two three four",
    "Ünïcode keeps É and é apart 😀 é",
    "nul\0inside \x1c \x85   words",
    "x" * 5000,
    "x" * 4999 + "y",
]


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))


def key_of(line: str) -> str:
    return lowercase_ascii(line).strip(" \t\n\x0b\x0c\r")


def reference_line_dedup(texts: list[str | None], min_documents: int) -> list[tuple]:
    lines = [(text or "").split("\n") for text in texts]
    doc_freqs = Counter(
        key for doc_lines in lines for key in set(map(key_of, doc_lines)) if key
    )
    retained = [
        [line for line in doc_lines if doc_freqs[key_of(line)] < min_documents]
        for doc_lines in lines
    ]
    return [
        (n, "\n".join(retained[n]), len(lines[n]), len(lines[n]) - len(retained[n]))
        for n in range(len(texts))
    ]


def prose(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a three-partition DataFrame of documents with sequential IDs starting at 0."""
    return make_df(spark, "doc_id bigint, text string", enumerate(texts)).repartition(3)


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}
