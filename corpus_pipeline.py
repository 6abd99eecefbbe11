"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes the session, the documents that the stage before it kept, and the folder of input tables. All but
the last return rows with the columns of ``documents``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from magnetide.functions.columns import quoted
from magnetide.llm.line_dedup import remove_repeated_lines
from magnetide.llm.mixing import mix_sources
from magnetide.llm.near_dedup import drop_near_duplicates
from magnetide.llm.queries import (
    BOILERPLATE_MIN_DOCUMENTS,
    MIX_CONFIG,
    pack_documents,
    read_corpus_table,
)
from magnetide.llm.toxicity import drop_toxic, fit_toxicity
from magnetide.llm.words import WORD_PATTERN
from magnetide.session import get_session, materialize


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents and drop toxic documents. Null text is treated as empty."""
    return drop_toxic(
        docs, fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and recompute ``n_chars``.

    Documents that lose all their words are dropped. Those that never had any are kept, and null text becomes empty.
    """
    input_df = docs.select(
        "doc_id", "text", struct(*map(quoted, docs.columns)).alias("row")
    )
    cleaned = remove_repeated_lines(input_df, min_documents=BOILERPLATE_MIN_DOCUMENTS)
    cleaned = cleaned.filter((col("n_dropped") == 0) | col("text").rlike(WORD_PATTERN))
    updated_columns = {"text": col("text"), "n_chars": length("text").cast("long")}
    return cleaned.select(
        *(
            updated_columns.get(name, col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each group sharing 80% of its five-word shingles. Documents without words are all kept."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count."""
    return mix_sources(docs, **MIX_CONFIG)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the chunks into 2,048-token sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "input", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the packed pieces")
    arguments = parser.parse_args()
    run(get_session(), arguments.input).write.parquet(arguments.output)
