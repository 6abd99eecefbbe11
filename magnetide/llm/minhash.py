"""Word shingling, MinHash signatures, and an inverted-index similarity join within a block of documents."""

import math
from itertools import accumulate
from typing import NamedTuple

import numpy as np

from magnetide.llm.arrays import (
    changes,
    odd_constants,
    run_ids,
    concat_ranges,
    mix64,
    run_offsets,
)
from magnetide.llm.words import split_words

_PARITY_BITS_PER_SHINGLE = 2


class HashedSets(NamedTuple):
    """Sets of 64-bit hashes, concatenated into one flat array."""

    values: np.ndarray
    sizes: np.ndarray


def build_shingle_sets(texts: list[bytes], width: int) -> HashedSets:
    """Return each text's distinct ``width``-word shingles. Shorter texts have one, or none if they have no words."""
    words = split_words(texts)
    padded_lengths = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    padded = np.zeros(padded_lengths.sum() + width, np.uint64)
    padded[concat_ranges(run_offsets(padded_lengths), words.counts)] = words.hashes()
    windows = sum(
        padded[offset : offset - width] * factor
        for offset, factor in enumerate(odd_constants(width))
    )
    counts = np.maximum(padded_lengths - width + 1, 0)
    shingles = mix64(windows[concat_ranges(run_offsets(padded_lengths), counts)])

    starts = run_offsets(counts)
    for start, count in zip(starts.tolist(), counts.tolist(), strict=True):
        shingles[start : start + count].sort()
    is_distinct = changes(shingles)
    is_distinct[starts[counts > 0]] = True
    duplicate_counts = np.diff(
        np.searchsorted(np.flatnonzero(~is_distinct), starts + counts), prepend=0
    )
    return HashedSets(shingles[is_distinct], counts - duplicate_counts)


def compute_digests(sets: HashedSets) -> np.ndarray:
    """Return two 64-bit checksums per set, used to identify identical sets."""
    sums = np.zeros((2, len(sets.sizes)), np.uint64)
    non_empty = sets.sizes > 0
    for row, values in zip(sums, (sets.values, mix64(sets.values)), strict=True):
        row[non_empty] = np.add.reduceat(values, run_offsets(sets.sizes)[non_empty])
    return sums.view(np.int64)


def compute_signatures(sets: HashedSets, num_hashes: int) -> np.ndarray:
    """Return a MinHash signature per non-empty set. Each entry hashes its position and the minimum permuted value."""
    starts = run_offsets(sets.sizes)[sets.sizes > 0]
    permuted = np.empty_like(sets.values)
    minima = [
        np.minimum.reduceat(np.multiply(sets.values, f, out=permuted), starts)
        for f in odd_constants(num_hashes)
    ]
    return (
        mix64(np.column_stack(minima)) + np.arange(num_hashes, dtype=np.uint64)
    ).view(np.int64)


def match_threshold(num_hashes: int, similarity: float, miss_rate: float) -> int:
    """Return the highest collision threshold (at least 1) that keeps the false negative rate within ``miss_rate``."""
    probabilities = (
        math.comb(num_hashes, k) * similarity**k * (1 - similarity) ** (num_hashes - k)
        for k in range(num_hashes)
    )
    return max(1, sum(cdf <= miss_rate for cdf in accumulate(probabilities)))


def build_parity_bitmaps(sets: HashedSets) -> HashedSets:
    """Build a bitmap per set in which each value flips one bit, stored as a power-of-two number of 64-bit words."""
    widths = 1 << np.ceil(
        np.log2(np.maximum(sets.sizes * _PARITY_BITS_PER_SHINGLE / 64, 1))
    ).astype(np.int64)
    bits = 64 * widths
    indices = np.repeat(run_offsets(bits), sets.sizes) + (
        sets.values.view(np.int64) & np.repeat(bits - 1, sets.sizes)
    )
    parity = np.bincount(indices, minlength=bits.sum()) % 2 == 1
    return HashedSets(np.packbits(parity, bitorder="little").view(np.int64), widths)


def jaccard_upper_bounds(
    left: HashedSets, left_sizes: np.ndarray, right: HashedSets, right_sizes: np.ndarray
) -> np.ndarray:
    """Compute an upper bound on each pair's Jaccard similarity from ``build_parity_bitmaps`` output and set sizes.

    Each bit that differs between two bitmaps implies a value in the sets' symmetric difference (Sandes et al., 2020).
    The longer bitmap of a pair is XOR-folded to the width of the shorter.
    """

    def fold_bitmaps(
        bitmaps: HashedSets, indices: np.ndarray, width: int
    ) -> np.ndarray:
        words = bitmaps.values.view(np.uint64)[
            concat_ranges(run_offsets(bitmaps.sizes)[indices], bitmaps.sizes[indices])
        ]
        return np.bitwise_xor.reduceat(
            words.reshape(-1, width), run_offsets(bitmaps.sizes[indices] // width)
        ).T.copy()

    hamming_distances = np.zeros((len(left_sizes), len(right_sizes)), np.int64)
    for width in np.union1d(left.sizes, right.sizes):
        rows = np.flatnonzero(left.sizes >= width)
        columns = np.flatnonzero(right.sizes >= width)
        if not len(rows) or not len(columns):
            break
        differing_bits = np.zeros((len(rows), len(columns)), np.int32)
        for left_word, right_word in zip(
            fold_bitmaps(left, rows, width),
            fold_bitmaps(right, columns, width),
            strict=True,
        ):
            differing_bits += np.bitwise_count(left_word[:, None] ^ right_word)
        hamming_distances[np.ix_(rows, columns)] = differing_bits
    size_sums = np.add.outer(left_sizes, right_sizes)
    max_overlap = np.minimum(
        (size_sums - hamming_distances) // 2, np.minimum.outer(left_sizes, right_sizes)
    )
    return max_overlap / (size_sums - max_overlap)


class PostingLists:
    """An inverted index from signature values to documents, covering the first ``hosts`` documents of a block."""

    def __init__(self, postings: HashedSets, hosts: int):
        self._hosts = hosts
        self._starts = run_offsets(postings.sizes)
        self._sizes = postings.sizes
        # Encode each entry as list index * hosts + document index, so one sorted array holds all posting lists.
        self._lists = np.unique(postings.values, return_inverse=True)[1] * hosts
        doc_indices = run_ids(postings.sizes[:hosts])
        self._entries = np.append(
            np.sort(self._lists[: len(doc_indices)] + doc_indices),
            np.iinfo(np.int64).max,
        )

    def matches(self, probe: int, eligible: np.ndarray, threshold: int) -> np.ndarray:
        """Return ``eligible`` documents sharing at least ``threshold`` lists with the probe, most collisions first.

        Uses prefix filtering, with the probe's lists ordered shortest first. A document found only in the last
        ``threshold - 1`` lists cannot match, so only the prefix before them is merged. The resulting candidates are
        then looked up in the long lists by binary search.
        """
        lists = self._lists[self._starts[probe] :][: self._sizes[probe]]
        prefix, long_lists = np.split(lists, [len(lists) - threshold + 1])
        starts, ends = np.searchsorted(self._entries, [prefix, prefix + self._hosts])
        prefix_hits = np.bincount(
            self._entries[concat_ranges(starts, ends - starts)] % self._hosts,
            minlength=self._hosts,
        )
        candidates = np.flatnonzero(eligible & (prefix_hits > 0))
        keys = long_lists[:, None] + candidates
        collisions = prefix_hits[candidates] + (
            self._entries[np.searchsorted(self._entries, keys)] == keys
        ).sum(axis=0)
        order = np.argsort(-collisions, kind="stable")
        return candidates[order[collisions[order] >= threshold]]


class FullSets:
    """Exact Jaccard similarity between the documents of a block."""

    def __init__(self, sets: HashedSets):
        distinct, self._members = np.unique(sets.values, return_inverse=True)
        self._starts = run_offsets(sets.sizes)
        self._sizes = sets.sizes
        self._marked_by = np.full(len(distinct), -1)

    def confirm(
        self, probe: int, candidates: np.ndarray, similarity: float
    ) -> np.ndarray:
        """Return the ``candidates`` whose Jaccard similarity to the probe is at least ``similarity``."""
        self._marked_by[self._members[self._starts[probe] :][: self._sizes[probe]]] = (
            probe
        )
        sizes = self._sizes[candidates]
        in_probe = (
            self._marked_by[
                self._members[concat_ranges(self._starts[candidates], sizes)]
            ]
            == probe
        )
        overlap = np.add.reduceat(in_probe, run_offsets(sizes), dtype=np.int64)
        # Division is correctly rounded, so a ratio that equals the threshold as a fraction equals it as a double.
        return candidates[
            overlap / (sizes + self._sizes[probe] - overlap) >= similarity
        ]


def join_block(
    posting_lists: PostingLists,
    sets: FullSets,
    labels: np.ndarray,
    hosts: int,
    threshold: int,
    similarity: float,
) -> np.ndarray:
    """Merge the cluster ``labels`` of similar documents, keeping the minimum label of each cluster.

    The first ``hosts`` documents are indexed, and the remaining documents probe that index. If all are indexed, each
    probes the documents before it (a self-join). Documents that already share a label are never compared, so a
    cluster of near-duplicates costs one comparison per document.
    """
    labels = labels.copy()
    for probe in range(hosts if len(labels) > hosts else 1, len(labels)):
        eligible = (labels[:hosts] != labels[probe]) & (np.arange(hosts) < probe)
        if not eligible.any():
            continue
        # Verify the top candidate first: it usually matches, so the rest of its cluster can be skipped.
        for candidates in np.split(
            posting_lists.matches(probe, eligible, threshold), [1]
        ):
            if len(candidates := candidates[labels[candidates] != labels[probe]]):
                matched_labels = labels[
                    [probe, *sets.confirm(probe, candidates, similarity)]
                ]
                labels[np.isin(labels, matched_labels)] = matched_labels.min()
    return labels
