import random
from itertools import combinations

import numpy as np
import pytest

from magnetide.llm import minhash, near_dedup
from magnetide.llm.near_dedup import (
    MatchSettings,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    reference_connected_components,
    prose,
    tokenize,
)
from tests.support import make_df, collect_sorted_rows


def shingles_of(text: str | None) -> set[tuple]:
    words = tokenize(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def compute_reference_clusters(
    texts: list[str | None], threshold_pct: int
) -> list[tuple]:
    shingle_sets = list(map(shingles_of, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    component_ids = reference_connected_components(range(len(shingle_sets)), edges)
    return [
        (n, len(shingle_sets[n]), component_ids[n], component_ids[n] == n, 1)
        for n in range(len(shingle_sets))
    ]


@pytest.mark.parametrize("block_weight", [1 << 18, 12_000])
def test_clusters_match_brute_force_reference(spark, block_weight):
    rng = random.Random(9)
    template = prose(rng, 150)
    edit_chain = [prose(rng, 120)]
    shared_prefix = prose(rng, 80)
    for _ in range(40):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    boundary_texts = [
        " ".join(f"n{n}" for n in range(length)) for length in (24, 21, 18)
    ]
    texts = (
        [apply_random_edits(rng, template, rng.randrange(5)) for _ in range(250)]
        + edit_chain
        + boundary_texts
        + EDGE_CASE_TEXTS * 2
    )
    texts += [f"{shared_prefix} {prose(rng, rng.randrange(2, 30))}" for _ in range(80)]
    texts += [
        long_text := prose(rng, 30_000),
        apply_random_edits(rng, long_text, 100),
        long_text[: len(long_text) // 2] + prose(rng, 15_000),
    ]
    rng.shuffle(texts)
    clusters = near_duplicate_groups(
        create_documents_df(spark, texts),
        MatchSettings(similarity=0.85, block_weight=block_weight),
    )
    assert collect_sorted_rows(clusters) == compute_reference_clusters(texts, 85)


def test_minhash_signatures_estimate_jaccard_similarity():
    rng = random.Random(10)
    match_counts = []
    similarities = []
    for _ in range(400):
        texts = [text := prose(rng, 130), apply_random_edits(rng, text, 2)]
        signature_a, signature_b = minhash.compute_signatures(
            minhash.build_shingle_sets([text.encode() for text in texts], 5), 64
        )
        a, b = map(shingles_of, texts)
        match_counts.append((signature_a == signature_b).sum())
        similarities.append(len(a & b) / len(a | b))
    similarities = np.array(similarities)
    z_scores = (match_counts - 64 * similarities) / np.sqrt(
        64 * similarities * (1 - similarities)
    )
    assert abs(z_scores.mean()) < 0.2 and 0.85 < z_scores.std() < 1.15


def test_posting_list_skip_merge_matches_brute_force_count():
    values = np.random.default_rng(11).integers(0, 2, (200, 16)) + 2 * np.arange(16)
    postings = minhash.PostingLists(
        minhash.HashedSets(values.ravel(), np.full(200, 16)), hosts=150
    )
    for probe in range(150, 200):
        expected = np.flatnonzero((values[:150] == values[probe]).sum(axis=1) >= 11)
        assert (
            sorted(postings.matches(probe, np.ones(150, bool), threshold=11))
            == expected.tolist()
        )


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    rows = [
        (1, "a b", 0),
        (1, "a b", 0),
        (2, "A  B", 1),
        (3, None, 2),
        (4, None, None),
        (None, "a b", 3),
        (5, "c", 4),
    ]
    docs = make_df(spark, "doc_id bigint, text string, kept int", rows)
    assert collect_sorted_rows(drop_near_duplicates(docs)) == [
        rows[0],
        rows[3],
        rows[4],
        rows[6],
        rows[5],
    ]
    assert drop_near_duplicates(docs.limit(0)).collect() == []


def test_texts_below_similarity_threshold_are_not_shuffled_across_blocks(
    spark, monkeypatch
):
    rng = random.Random(12)
    materialized = []
    materialize = near_dedup.materialize

    def materialize_spy(df, label):
        materialized.append((label, materialize(df, label)))
        return materialized[-1][1]

    monkeypatch.setattr(near_dedup, "materialize", materialize_spy)
    template = prose(rng, 300)
    texts = [apply_random_edits(rng, template, 1 if n < 6 else 8) for n in range(200)]
    clusters = near_duplicate_groups(
        create_documents_df(spark, texts), MatchSettings(block_weight=20_000)
    )
    assert collect_sorted_rows(clusters) == compute_reference_clusters(texts, 80)
    assert (
        0
        < sum(df.count() for label, df in materialized if label == "visits")
        < len(texts)
    )


def test_bitmap_bounds_never_underestimate_jaccard_similarity():
    rng = random.Random(13)
    words = prose(rng, 1100).split()
    lengths = (3, 7, 34, 38, 250, 270, 1000, 1100)
    texts = [
        apply_random_edits(rng, " ".join(words[:length]), edits)
        for length in lengths
        for edits in range(3)
    ]
    hashed_sets = minhash.build_shingle_sets([text.encode() for text in texts], 5)
    reference_sets = list(map(shingles_of, texts))
    bitmaps = minhash.build_parity_bitmaps(hashed_sets)
    exact = np.array(
        [[len(a & b) / len(a | b) for b in reference_sets] for a in reference_sets]
    )
    bounds = minhash.jaccard_upper_bounds(
        bitmaps, hashed_sets.sizes, bitmaps, hashed_sets.sizes
    )
    assert (bounds >= exact).all() and (bounds[exact < 0.7] < 0.8).mean() > 0.95
