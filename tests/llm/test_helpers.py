"""Tests for tokenization, hashing and connected components."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from magnetide.llm import components
from magnetide.llm.arrays import merge_labels, chunk_slices
from magnetide.llm.perfect_hash import PerfectHash
from magnetide.llm.words import split_words
from tests.llm.corpora import reference_connected_components, tokenize
from tests.support import make_df, collect_sorted_rows


@given(
    st.lists(
        st.text("aAbé \t\n\0", max_size=50) | st.text("ab", min_size=28, max_size=36),
        min_size=1,
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = split_words([text.encode() for text in texts])
    expected_words = [word for text in texts for word in tokenize(text)]
    assert words.counts.tolist() == [len(tokenize(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(expected_words, hashes, strict=True)))
        == len(set(expected_words))
        == len(set(hashes))
    )


@given(st.lists(st.integers(0, 30)))
def test_chunks_cover_all_items_within_size_limit(sizes):
    chunks = [
        sizes[chunk_slice] for chunk_slice in chunk_slices(np.array(sizes, int), 20)
    ]
    assert [size for chunk in chunks for size in chunk] == sizes
    assert all(len(chunk) == 1 or sum(chunk) <= 20 for chunk in chunks)


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1))
def test_merge_labels_assigns_lowest_reachable_node(edges):
    labels = merge_labels(np.arange(20), *np.array(edges).T)
    assert dict(enumerate(labels.tolist())) == reference_connected_components(
        range(20), edges
    )


@pytest.mark.parametrize("count", [1, 2, 64, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    low = np.random.default_rng(count).permutation(count).astype(np.uint64)
    high = low // np.uint64(2)
    perfect_hash = PerfectHash.build(high, low)
    assert sorted(perfect_hash.slots(high, low)) == list(range(count))
    assert sum(perfect_hash.level_bits) <= 3.5 * count + 256


@pytest.mark.parametrize("links_per_task", [50, 1000])
def test_connected_components_on_path_star_and_random_graphs(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    rng = random.Random(1)
    path = rng.sample(range(-40, 40), 80)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 300)),
        (7000, 7000),
        (400, 401),
        (401, 400),
    ]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = collect_sorted_rows(
        components.connected_components(
            make_df(spark, "a bigint, b bigint", edges).repartition(8, "a")
        )
    )
    assert actual == sorted(
        (node, component_id)
        for node, component_id in expected.items()
        if node != component_id
    )
