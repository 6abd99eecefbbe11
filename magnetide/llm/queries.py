"""Queries that run each corpus operator on its full input table with production settings.

All input tables are stored in one folder: ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding, label).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, sha2

from magnetide.llm.embedding_dedup import embedding_duplicate_groups
from magnetide.llm.frames import use_small_batches
from magnetide.llm.language_model import score_documents
from magnetide.llm.line_dedup import remove_repeated_lines
from magnetide.llm.main_text import extract_main_text
from magnetide.llm.mixing import plan_mix
from magnetide.llm.near_dedup import MatchSettings, near_duplicate_groups
from magnetide.llm.neighbours import nearest_neighbours
from magnetide.llm.packing import pack_examples
from magnetide.llm.tokenizing import resolve_tokenizer_path
from magnetide.llm.toxicity import fit_toxicity, with_toxicity
from magnetide.sources.tables import table_path

# A line is boilerplate if it appears in at least this many documents.
BOILERPLATE_MIN_DOCUMENTS = 10

# Weights cycle over sources in name order. The budget is 150% of the corpus word count, with up to 2 copies per document.
MIX_CONFIG = {"weights": (3, 1, 2), "budget": 1.5, "max_repeats": 2}

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table and configure the session to use small batches, since its rows are large."""
    use_small_batches(spark)
    return spark.read.parquet(table_path(folder, name))


def held_out(one_in: int) -> Column:
    """Return a predicate for the holdout set: about one in ``one_in`` documents, selected by a checksum of the id."""
    return coalesce(crc32(col("doc_id").cast("string")) % one_in == 0, lit(False))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group same-label embeddings with cosine similarity >= 0.98, marking the first of each group as kept."""
    return embedding_duplicate_groups(
        read_corpus_table(spark, folder, "embeddings"), threshold=0.98, label="label"
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines found in ten or more documents, and return each document's line counts and cleaned text digest."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    cleaned = remove_repeated_lines(docs, min_documents=BOILERPLATE_MIN_DOCUMENTS)
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every web page."""
    texts = extract_main_text(read_corpus_table(spark, folder, "pages"))
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source's target size in the training mix and the number of words sampled from each document."""
    plan = plan_mix(read_corpus_table(spark, folder, "documents"), **MIX_CONFIG)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with five-word shingle Jaccard similarity >= 0.85, marking the first of each group as kept."""
    docs = read_corpus_table(spark, folder, "documents")
    return near_duplicate_groups(docs, MatchSettings(similarity=0.85)).drop("n_rows")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, returning one row per piece with a checksum of its token ids."""
    return pack_documents(read_corpus_table(spark, folder, "documents")).drop("ids")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack the given documents as in ``packed_sequences``, retaining the token ``ids`` column."""
    pieces = pack_examples(
        docs, resolve_tokenizer_path(TOKENIZER), end_id=END_OF_DOCUMENT
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a hidden Markov language model on 90% of the documents and return every document's likelihood."""
    return score_documents(
        read_corpus_table(spark, folder, "documents"), training=~held_out(one_in=10)
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a toxicity classifier on 80% of the labels and score every document."""
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    scored = with_toxicity(docs, fit_toxicity(docs, labels.filter(~held_out(one_in=5))))
    return scored.select(
        "doc_id", held_out(one_in=5).alias("held_out"), "score", "predicted"
    )
