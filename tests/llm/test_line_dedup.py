import random

import pytest

from magnetide.llm import line_dedup
from magnetide.llm.line_dedup import build_line_index, remove_repeated_lines
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, reference_line_dedup
from tests.support import make_df, collect_sorted_rows

PARAMETRIZE_JOIN_STRATEGIES = pytest.mark.parametrize(
    "broadcast_bytes", [1 << 20, -1], ids=["broadcast", "routed"]
)


@PARAMETRIZE_JOIN_STRATEGIES
@pytest.mark.parametrize("min_documents", [1, 4])
def test_matches_reference_implementation(
    spark, monkeypatch, broadcast_bytes, min_documents
):
    monkeypatch.setattr(line_dedup, "PROBES_PER_GROUP", 5000)
    rng = random.Random(2)
    templates = (
        "line {}",
        " LINE {}\r",
        "line  {}",
        "líne {}",
        "LÍNE {}",
        " line {}",
        "hot",
        "",
    )
    texts = [
        "\n".join(rng.choice(templates).format(rng.randrange(60)) for _ in range(6))
        for _ in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "alone\n" * 50,
        "\n".join(f"line {n}" for n in range(40_000)),
    ]
    cleaned = remove_repeated_lines(
        create_documents_df(spark, texts),
        min_documents=min_documents,
        keys_per_shard=100,
        broadcast_bytes=broadcast_bytes,
    )
    assert collect_sorted_rows(cleaned) == reference_line_dedup(texts, min_documents)


@PARAMETRIZE_JOIN_STRATEGIES
def test_handles_duplicate_rows_null_ids_and_column_name_collisions(
    spark, broadcast_bytes
):
    rows = [
        (1, "a\nb", "k", 7),
        (1, "a\nb", "k", 7),
        (1, "c\na", "l", 7),
        (None, "A\nd", None, None),
    ]
    docs = make_df(spark, "doc_id bigint, text string, key string, n_lines int", rows)
    cleaned = remove_repeated_lines(
        docs, min_documents=3, broadcast_bytes=broadcast_bytes
    )
    assert cleaned.columns == ["doc_id", "text", "key", "n_lines", "n_dropped"]
    assert collect_sorted_rows(cleaned) == [
        (1, "b", "k", 2, 1),
        (1, "b", "k", 2, 1),
        (1, "c", "l", 2, 1),
        (None, "d", None, 2, 1),
    ]
    assert (
        remove_repeated_lines(docs.limit(0), broadcast_bytes=broadcast_bytes).collect()
        == []
    )


def test_index_is_compact_and_avoids_shuffling_documents(spark):
    docs = make_df(
        spark,
        "doc_id bigint, text string",
        [(n, f"a long line {n // 2} " * 20) for n in range(20_000)],
    )
    index = build_line_index(docs, keys_per_shard=2500)
    assert (index.keys, index.shard_count) == (10_000, 4)
    assert (
        sum(
            len(s.bits) + len(s.fingerprints) + len(s.counts)
            for s in index.shards.collect()
        )
        < 12.5 * index.keys
    )
    plan = (
        remove_repeated_lines(docs)
        .filter("text != ''")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
