"""Word splitting and hashing for UTF-8 text, processed in chunks of about one megabyte."""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from magnetide.functions.columns import ColumnOrName, as_column
from magnetide.llm.arrays import GOLDEN_RATIO_64, chunk_slices, mix64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 20
# Overhead added to each text's size, which also caps the number of rows per chunk.
_BYTES_PER_ROW = 256

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_MAX_SHORT_WORD_BYTES = 32


def byte_table(*, lower: bool, separators: str = string.whitespace) -> bytes:
    """Build a ``split_words`` translation table that maps ASCII ``separators`` to spaces and can lowercase A-Z."""
    upper = string.ascii_uppercase if lower else ""
    return bytes.maketrans(
        (upper + separators).encode(), (upper.lower() + " " * len(separators)).encode()
    )


LOWER_CASE_TABLE = byte_table(lower=True)


def text_bytes(text: ColumnOrName) -> Column:
    """Cast a text column to binary, treating null as an empty string."""
    return coalesce(as_column(text), lit("")).cast("binary")


def text_portions(
    texts: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield the row slice and texts for each consecutive chunk of a column. Texts are never split across chunks."""
    for row_slice in chunk_slices(
        pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW, CHUNK_BYTES
    ):
        yield row_slice, texts[row_slice].to_pylist()


def iter_texts(texts: pa.Array) -> Iterator[bytes]:
    """Iterate over the texts without copying the whole column at once."""
    for _, chunk in text_portions(texts):
        yield from chunk


class Words(NamedTuple):
    """Words in a batch of texts, as spans of ``data``, each preceded by a space. ``counts`` holds words per text."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Hashing of short words is vectorized, eight bytes at a time."""
        hashes = mix64(
            self._read(self.starts, self.lengths)
            + self.lengths.astype(np.uint64) * GOLDEN_RATIO_64
        )
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _MAX_SHORT_WORD_BYTES, 8):
            remaining = self.lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending] ^ self._read(self.starts[pending] + offset, remaining)
            )
            pending = pending[remaining > 8]
        hashes[pending] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.spelled(pending)),
            np.uint64,
            len(pending),
        )
        return hashes

    def tails(self, length: int) -> np.ndarray:
        """Return each word's suffix of up to ``length`` bytes (at most four), packed into an integer."""
        suffix_lengths = np.minimum(self.lengths, length)
        return self._read(
            self.starts + self.lengths - suffix_lengths, suffix_lengths
        ).astype(np.uint32)

    def spelled(self, indices: np.ndarray) -> list[bytes]:
        """Return the bytes of the words at ``indices``."""
        spans = zip(
            self.starts[indices].tolist(), self.lengths[indices].tolist(), strict=True
        )
        return [self.data[start : start + length] for start, length in spans]

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to the first eight bytes of each span as a little-endian integer."""
        windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def split_words(texts: list[bytes], table: bytes = LOWER_CASE_TABLE) -> Words:
    """Apply the byte translation ``table`` to the texts and split them on spaces."""
    # Pad with trailing spaces so the last word can be read eight bytes at a time.
    data = b" ".join([b"", *texts, b" " * 8]).translate(table)
    in_word = np.frombuffer(data, np.uint8) != _SPACE
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = edges[::2] + 1
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return Words(
        data,
        starts,
        edges[1::2] - edges[::2],
        np.diff(np.searchsorted(starts, text_ends), prepend=0),
    )
