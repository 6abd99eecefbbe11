"""Test the built-in queries and the corpus pipeline on the sample tables."""

import re
import zlib
from html import unescape

import numpy as np
import pytest

import corpus_pipeline
from magnetide.llm import expected, queries
from magnetide.session import materialize
from tests.llm.corpora import EDGE_CASE_TEXTS, reference_line_dedup
from tests.support import assert_tables_equal, collect_sorted_rows, run_sql, write_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.repeated_lines, expected.REPEATED_LINES_SQL),
        (queries.near_duplicates, expected.NEAR_DUPLICATES_SQL),
        (queries.embedding_duplicates, expected.EMBEDDING_DUPLICATES_SQL),
    ],
    ids=["lines", "documents", "embeddings"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    assert_tables_equal(query(spark, sample_dir), run_sql(sample_dir, sql))


def test_page_texts_match_article_content(spark, sample_dir):
    def extract_article(html: str) -> str:
        blocks = re.split(
            r"<[^>]*>", re.search(r"<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )

    pages = collect_sorted_rows(queries.read_corpus_table(spark, sample_dir, "pages"))
    expected_rows = [
        (page_id, url, extract_article(html), len(extract_article(html)))
        for page_id, url, html in pages
    ]
    assert collect_sorted_rows(queries.page_texts(spark, sample_dir)) == expected_rows


def test_embedding_neighbours_recall_is_at_least_90_percent(spark, data_root):
    ground_truth = run_sql(
        data_root / "sf0.1",
        """SELECT q.vec_id AS query_id, v.vec_id FROM embeddings q, embeddings v
        WHERE q.vec_id % 20 = 0 AND q.vec_id <> v.vec_id
        QUALIFY row_number() OVER (PARTITION BY q.vec_id ORDER BY -list_dot_product(q.embedding, v.embedding)) <= 20""",
    )
    neighbours = collect_sorted_rows(
        queries.embedding_neighbours(spark, str(data_root / "sf0.1")),
        "query_id",
        "vec_id",
    )
    assert len(neighbours) == ground_truth.num_rows
    assert (
        len(set(neighbours) & {tuple(row.values()) for row in ground_truth.to_pylist()})
        >= 0.9 * ground_truth.num_rows
    )


def test_source_mix_meets_targets_within_tolerance(spark, sample_dir):
    sources = (
        queries.source_mix(spark, sample_dir)
        .groupBy("source_size", "target", "source")
        .sum("taken")
    )
    source_sizes, targets, sampled_sizes = np.array(
        collect_sorted_rows(sources.drop("source"))
    ).T
    assert targets.sum() == pytest.approx(1.5 * source_sizes.sum())
    np.testing.assert_allclose(sampled_sizes, targets, rtol=0.05)


def test_predicts_held_out_toxicity_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labeled_scores = scores.join(
        queries.read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    # Exclude low-quality texts labeled toxic: they may have no toxic words left, so the text alone cannot predict the label.
    labeled_scores = labeled_scores.filter("toxic = 0 OR quality = 1")
    (_, false_positive_rate), (_, recall) = collect_sorted_rows(
        labeled_scores.groupBy("toxic").avg("predicted")
    )
    assert false_positive_rate <= 0.01 and recall >= 0.95


def test_language_model_beats_unigram_baseline_on_held_out_texts(spark, sample_dir):
    scores = queries.language_model_scores(spark, sample_dir).filter("held_out")
    baseline_scores, model_scores = np.array(
        collect_sorted_rows(scores, "base_score", "score")
    ).T
    assert (model_scores > baseline_scores).mean() > 0.9


def test_each_pipeline_stage_produces_expected_output(spark, sample_dir):
    outputs = [queries.read_corpus_table(spark, sample_dir, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], sample_dir), name))
    assert all(output.dtypes == outputs[0].dtypes for output in outputs[:-1])
    raw, non_toxic, line_deduped, near_deduped, mixed, segments = (
        output.collect() for output in outputs
    )
    assert set(non_toxic) < set(raw) and len(non_toxic) > 0.8 * len(raw)
    reference_pairs = zip(
        non_toxic,
        reference_line_dedup([row.text for row in non_toxic], 10),
        strict=True,
    )
    expected_rows = {
        (row.doc_id, text, len(text))
        for row, (_, text, _, _) in reference_pairs
        if text.strip()
    }
    assert {
        (row.doc_id, row.text, row.n_chars) for row in line_deduped
    } == expected_rows
    assert sum(row.n_chars for row in line_deduped) < sum(
        row.n_chars for row in non_toxic
    )
    assert set(near_deduped) < set(line_deduped) and len(
        {row.text for row in near_deduped if row.text}
    ) > 0.8 * len(line_deduped)
    assert set(mixed) < set(near_deduped) and len(mixed) == pytest.approx(
        1.5 * len(near_deduped), rel=0.1
    )
    assert sorted(
        segment.doc_id for segment in segments if segment.start == 0
    ) == sorted(row.doc_id for row in mixed)
    assert all(segment.ids_crc32 == zlib.crc32(segment.ids) for segment in segments)


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS], ids=["empty", "odd"])
def test_pipeline_handles_empty_and_edge_case_tables(spark, tmp_path, texts):
    rows = [
        (n % 9 or None, text, None, "a" if n % 2 else None, None, 0, 0)
        for n, text in enumerate(texts)
    ] * 2
    write_table(
        tmp_path / "documents.parquet",
        f"{DOCUMENTS_SCHEMA}, n_lines int, row int",
        rows,
    )
    write_table(tmp_path / "labels.parquet", "doc_id bigint, toxic int", [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty() == (not texts)
