"""Batch text tokenization with a per-worker cache, so each distinct word is tokenized only once."""

import os
from collections.abc import Callable
from itertools import compress
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from magnetide.llm.arrays import concat_ranges
from magnetide.llm.words import byte_table, split_words

# A full cache uses about 100 MB. It is reset when full and quickly warms up again on frequent words.
_CACHED_WORDS = 1 << 22
_CACHED_IDS_PER_WORD = 4

_WORDS_PER_BATCH = 64
_CASE_PRESERVING_TABLE = byte_table(lower=False)
_SPACING_PROBE = b" Two words,  it's\t1 2\n\nof the\rand\x0bso\x0con. "
_PLAIN_PROBE = b"thequickbrownfoxjumpsoverthelazydog Upper, CASE. miXed... x.,"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


class TextEncoder:
    """Encodes texts to the same token ids as the underlying tokenizer, without adding special tokens.

    If the tokenizer discards whitespace, a text's ids are the concatenation of its words' ids. Words are then looked
    up by 64-bit hash in a fixed-size cache, which is many times faster than tokenizing the full text.
    """

    def __init__(self, definition: str, *, cached_words: int = _CACHED_WORDS):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._drops_spaces = self._agrees(self._encode_any_words, _SPACING_PROBE)
        added = (
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._splits_plainly = self._agrees(
            self._encode_plain_words, _PLAIN_PROBE
        ) and not any(map(_is_plain, added))
        self._id_type = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        self._cache = _WordCache(cached_words, self._id_type)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        if not self._drops_spaces:
            return self._encode_whole(texts)
        words = split_words(texts, _CASE_PRESERVING_TABLE)
        hashes = words.hashes()
        entries = self._cache.find(hashes)
        misses = np.flatnonzero(entries == 0)
        new_hashes, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        new_ids, new_lengths = self._encode_words(words.spelled(misses[first_indices]))
        if not self._cache.has_room(len(new_hashes), len(new_ids)):
            self._cache = _WordCache(
                max(self._cache.capacity, len(new_hashes), len(new_ids)), self._id_type
            )
            return self.encode(texts)
        entries[misses] = self._cache.add(new_hashes, new_ids, new_lengths)[inverse]
        ids, lengths = self._cache.ids_of(entries)
        return ids, np.diff(
            np.append(0, np.cumsum(lengths))[np.cumsum(words.counts)], prepend=0
        )

    def _agrees(self, encode_words: Callable, probe: bytes) -> bool:
        return np.array_equal(
            encode_words(probe.split())[0], self._encode_whole([probe])[0]
        )

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        is_plain = (
            np.fromiter(map(_is_plain, words), bool, len(words)) & self._splits_plainly
        )
        lengths = np.empty(len(words), int)
        plain_ids, lengths[is_plain] = self._encode_plain_words(
            list(compress(words, is_plain.tolist()))
        )
        other_ids, lengths[~is_plain] = self._encode_any_words(
            list(compress(words, (~is_plain).tolist()))
        )
        ids = np.empty(lengths.sum(), "<u4")
        plain_id_mask = np.repeat(is_plain, lengths)
        ids[plain_id_mask], ids[~plain_id_mask] = plain_ids, other_ids
        return ids, lengths

    def _encode_plain_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Lowercase and split off punctuation here, bypassing the tokenizer's most expensive steps."""
        tokenize = self._tokenizer.model.tokenize
        ids = []
        lengths = []
        for word in b" ".join(words).lower().decode().split():
            letters = word.rstrip(".,")
            tokens = (
                tokenize(word)
                if letters == word
                else tokenize(letters) + tokenize(word[len(letters) :])
            )
            ids += [token.id for token in tokens]
            lengths.append(len(tokens))
        return np.array(ids, "<u4"), np.array(lengths, int)

    def _encode_any_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [], []
        for start in range(0, len(words), _WORDS_PER_BATCH):
            batch = [
                word.decode(errors="replace")
                for word in words[start : start + _WORDS_PER_BATCH]
            ]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoded.ids
            lengths += np.bincount(
                np.array(encoded.word_ids, int), minlength=len(batch)
            ).tolist()
        return np.array(ids, "<u4"), np.array(lengths, int)

    def _encode_whole(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        decoded = (text.decode(errors="replace") for text in texts)
        ids = [
            np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
            for text in decoded
        ]
        return np.concatenate(ids), np.array([len(text_ids) for text_ids in ids])


def _is_plain(word: bytes) -> bool:
    """Return whether a word consists of ASCII letters, optionally followed by periods and commas."""
    return word.rstrip(b".,").isalpha()


class _WordCache:
    """Direct-mapped cache of token ids by word hash. Entries are 1-indexed; a collision overwrites the slot."""

    def __init__(self, capacity: int, id_dtype: np.dtype):
        self.capacity, self._entries = capacity, 0
        self._slots = np.zeros(capacity, np.int32)
        self._hashes = np.zeros(capacity + 1, np.uint64)
        self._ends = np.zeros(capacity + 1, np.int32)
        self._ids = np.empty(_CACHED_IDS_PER_WORD * capacity, id_dtype)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the entry index for each hash, or 0 on a cache miss."""
        entries = self._slots[hashes % np.uint64(self.capacity)]
        return entries * (self._hashes[entries] == hashes)

    def has_room(self, num_words: int, num_ids: int) -> bool:
        return self._entries + num_words <= self.capacity and self._ends[
            self._entries
        ] + num_ids <= len(self._ids)

    def add(
        self, hashes: np.ndarray, ids: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Insert distinct words and return their entry indices."""
        entries = self._entries + 1 + np.arange(len(hashes))
        offset = self._ends[self._entries]
        self._slots[hashes % np.uint64(self.capacity)] = entries
        self._hashes[entries], self._ends[entries] = hashes, offset + np.cumsum(lengths)
        self._ids[offset : offset + len(ids)] = ids
        self._entries += len(hashes)
        return entries

    def ids_of(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the entries and the token count per entry."""
        starts = self._ends[entries - 1]
        lengths = self._ends[entries] - starts
        return self._ids[concat_ranges(starts, lengths)].astype("<u4"), lengths
