"""All credentials and account numbers in this module are synthetic test data."""

import hashlib
import random
import re
import zlib

import pytest

from magnetide.llm import checksums, queries
from tests.support import write_table

SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ia)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 16),
    ("hex", r"([0-9a-f]+)", 32),
]


def build_reference_report(text: str | None) -> tuple:
    spans = sorted(
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, pattern, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    serialized_spans = ",".join(span for _, _, span in spans)
    counts = (
        sum(pattern_index == i for _, pattern_index, _ in spans) for i in range(3)
    )
    return (
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def spelled(number: int, alphabet: str, width: int) -> str:
    return "".join(
        alphabet[number // len(alphabet) ** position % len(alphabet)]
        for position in reversed(range(width))
    )


@pytest.mark.parametrize(
    "text", ["A12UEL5L", "abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw"]
)
def test_bech32_checksum_matches_spec_test_vectors(text):
    assert checksums.passes_bech32(text)
    assert not checksums.passes_bech32(text[:-1] + "q")
