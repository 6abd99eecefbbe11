"""Tests for skewed joins, where the lookup table is too large to broadcast and one key has a third of the rows.

All texts are synthetic.
"""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from magnetide.llm import frames
from magnetide.llm.embedding_dedup import embedding_duplicate_groups
from magnetide.llm.mixing import plan_mix
from magnetide.llm.near_dedup import near_duplicate_groups
from tests.support import make_df, collect_sorted_rows

ROWS = range(600)


@pytest.fixture(autouse=True)
def tight_limits(monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 2)
    monkeypatch.setattr(frames, "ROWS_PER_SALT", 64)


@pytest.fixture
def unmerged_tasks(spark):
    spark.conf.set("spark.sql.adaptive.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_without_changing_results(
    spark, unmerged_tasks, how
):
    skewed_df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, 7, nullif(id, 1)) AS key", "id"
    )
    lookup_df = spark.range(5000).selectExpr("id AS key", "-id AS value").hint("merge")
    joined_df = frames.join_lookup(skewed_df, lookup_df, "key", how=how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )
    partition_ids = [
        partition_id
        for key, partition_id in joined_df.select("key", spark_partition_id()).collect()
        if key == 7
    ]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 2


def test_near_dedup_handles_large_exact_and_near_duplicate_groups(spark):
    exact_text, near_text = (
        " ".join(f"{prefix}{n}" for n in range(80)) for prefix in ("same", "close")
    )
    docs = make_df(
        spark,
        "doc_id bigint, text string",
        [(n, [exact_text, f"{near_text} {n}", f"only {n}"][n % 3]) for n in ROWS],
    )
    assert collect_sorted_rows(
        near_duplicate_groups(docs), "doc_id", "component_id"
    ) == [(n, [0, 1, n][n % 3]) for n in ROWS]


def test_embedding_dedup_handles_large_group_of_identical_vectors(spark):
    rows = [(n, [1.0, 2.0], n if n % 3 else 0) for n in ROWS]
    vectors = make_df(spark, "vec_id bigint, embedding array<float>, label int", rows)
    expected = [(n, 0, n, True) if n % 3 else (n, 199, 0, n == 0) for n in ROWS]
    assert (
        collect_sorted_rows(embedding_duplicate_groups(vectors, label="label"))
        == expected
    )


def test_plan_mix_handles_null_source_as_hot_key(spark):
    rows = [(n, "two words", [None, "news", "web"][n % 3]) for n in ROWS]
    plan = plan_mix(
        make_df(spark, "doc_id bigint, text string, source string", rows),
        [1],
        budget=0.5,
    )
    assert (
        collect_sorted_rows(
            plan.groupBy("source").agg(count("*"), F.sum("copies")).drop("source")
        )
        == [(200, 100)] * 3
    )
