"""Classify texts as toxic or ordinary using one Kneser-Ney bigram model per class.

Tokens are short subword pieces, so inflections share a stem and a bigram spans a word or a pair of words.
Both n-gram orders use continuation counts (the number of distinct tokens preceding an n-gram), which are robust to
boilerplate and large clusters of near-duplicates.

Independently estimated models would differ by chance on every rare n-gram, and that noise would dominate the few
informative words, so counts are pooled across classes. A bigram's count is split between the classes in the same ratio
as its last token's backoff count, and a token's in the overall ratio, unless the labels strongly support another split.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    least,
    length,
    lit,
    log,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from magnetide.functions.columns import ColumnOrName
from magnetide.llm.arrays import concat_ranges, run_offsets
from magnetide.llm.frames import Columns, map_batches, sample_by_hash
from magnetide.llm.words import (
    Words,
    byte_table,
    split_words,
    text_bytes,
    text_portions,
)
from magnetide.operators.rows import union_all
from magnetide.session import materialize

# Serves as both the start-of-text context and the end-of-text token.
_BOUNDARY = 0
_WITHOUT_PUNCTUATION = byte_table(
    lower=True, separators=string.whitespace + string.punctuation
)
_CLASSES = "ordinary", "toxic"

# A score is the probability that a passage of this many tokens, with the text's mean per-token log-odds, is toxic.
_NOMINAL_TOKENS = 100


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings for the toxicity models.

    Attributes:
        sample_documents, sample_bytes: Maximum number of labelled documents and bytes sampled per class.
            Whole documents are sampled by hash. The number of sampled tokens bounds the number of model entries.
        piece_bytes: Length of the subword pieces, in bytes.
        discount: Amount subtracted from each count and redistributed to the lower-order model.
        min_count: Bigrams with a lower count are pruned and back off entirely.
        odds_ratio, evidence: An n-gram gets its own class split if a G statistic of at least ``evidence`` shows its
            odds differ from the pooled odds by more than ``odds_ratio``. Topics and languages produce smaller ratios.
    """

    sample_documents: int = 20_000
    sample_bytes: int = 16 << 20
    piece_bytes: int = 5
    discount: float = 0.75
    min_count: int = 2
    odds_ratio: float = 3.0
    evidence: float = 10.0


class ToxicityModel(NamedTuple):
    """Bigram models for both classes. Each table has one column for the ordinary class and one for the toxic class.

    ``P(token | previous) = seen[pair] + backoff[previous] * unigram[token]``. The last row of each table is the
    fallback for unknown entries. A pair's key is ``previous * (len(tokens) + 1) + token``, by index into ``tokens``.
    """

    tokens: np.ndarray
    unigram: np.ndarray
    backoff: np.ndarray
    pairs: np.ndarray
    seen: np.ndarray
    prior_log_odds: float
    piece_bytes: int


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Fit the models on the documents labelled 1 (toxic) or 0 (ordinary) in ``labels``.

    Other labels, null ids and labels with no matching document are ignored. An id with both labels is treated as toxic,
    and texts are deduplicated per class. If either class is missing, only the class prior carries any signal.
    """
    labels_df = labels.select(
        col(id_column).alias("id"), col(label).try_cast("int").alias("toxic")
    )
    labels_df = (
        labels_df.where("id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
    )
    texts_df = docs.select(col(id_column).alias("id"), text_bytes(text).alias("text"))
    labels_df = materialize(
        labels_df.join(texts_df.select("id"), "id", "left_semi"), "labels"
    )
    num_ordinary, num_toxic = class_counts = labels_df.selectExpr(
        "count_if(toxic = 0)", "count_if(toxic = 1)"
    ).first()
    # With no labels, the prior favours the ordinary class.
    prior_log_odds = math.log((num_toxic + 0.5) / (num_ordinary + 1))

    sampled_labels_df = union_all(
        sample_by_hash(
            labels_df.where(col("toxic") == value),
            "id",
            settings.sample_documents,
            num_rows,
        )
        for value, num_rows in enumerate(class_counts)
    )
    sample_df = _sample_within_byte_limit(
        texts_df.join(broadcast(sampled_labels_df), "id"), settings.sample_bytes
    )
    bigrams_df = materialize(_count_pairs(sample_df, settings.piece_bytes), "bigrams")
    return ToxicityModel(
        *_estimate_model_tables(bigrams_df, settings),
        prior_log_odds,
        settings.piece_bytes,
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text: str = "text"
) -> DataFrame:
    """Add or replace the ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5) columns.

    The score increases with the log-likelihood ratio plus the prior, normalized by token count. It depends only on
    the full text, so identical texts get identical scores. Null text is scored as an empty string.
    """
    scored_df = docs.withColumn("score", _score(docs, model, text))
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, *, text: str = "text"
) -> DataFrame:
    """Filter out rows that ``with_toxicity`` would predict to be toxic, leaving the rest unchanged."""
    return docs.where(_score(docs, model, text) < 0.5)


class ToxicityScorer:
    """Scores texts using a model and prebuilt token and bigram indexes."""

    def __init__(self, model: ToxicityModel):
        self._model = model
        self._tokens = pd.Index(model.tokens)
        self._pairs = pd.Index(model.pairs)

    def of(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's natural log-likelihood under both classes, and its token count."""
        model, oov_index = self._model, len(self._tokens)
        hashes, counts = _tokens(texts, model.piece_bytes)
        token = self._tokens.get_indexer(hashes)
        token[token < 0] = oov_index
        previous = np.roll(token, 1)
        probs = model.backoff.take(previous, axis=0) * model.unigram.take(token, axis=0)
        probs += model.seen.take(
            self._pairs.get_indexer(previous * (oov_index + 1) + token), axis=0
        )
        return (
            np.add.reduceat(np.log(probs), run_offsets(counts), dtype=np.float64),
            counts,
        )


def _score(docs: DataFrame, model: ToxicityModel, text: ColumnOrName) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))
    prior_log_odds = model.prior_log_odds

    @arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = ToxicityScorer(ToxicityModel(*broadcast_model.value))
        for batch in batches:
            margins = np.empty(len(batch))
            for row_slice, texts in text_portions(batch):
                log_likelihoods, counts = scorer.of(texts)
                margins[row_slice] = (
                    log_likelihoods[:, 1] - log_likelihoods[:, 0] + prior_log_odds
                ) / counts
            yield pa.array(np.exp(-np.logaddexp(0, -_NOMINAL_TOKENS * margins)))

    return toxicity(text_bytes(text))


def _tokens(texts: list[bytes], piece_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token hashes, with a boundary token after each text, and the token count per text."""
    words = split_words(texts, _WITHOUT_PUNCTUATION)
    piece_counts = (words.lengths + piece_bytes - 1) // piece_bytes
    offsets = concat_ranges(0, piece_counts) * piece_bytes
    # A word's first piece includes the leading space, to distinguish it from the same letters mid-word.
    is_first_piece = offsets == 0
    starts = np.repeat(words.starts, piece_counts) + offsets - is_first_piece
    lengths = (
        np.minimum(np.repeat(words.lengths, piece_counts) - offsets, piece_bytes)
        + is_first_piece
    )
    text_ends = np.append(0, np.cumsum(piece_counts))[np.cumsum(words.counts)]
    counts = np.diff(text_ends, prepend=0)
    hashes = Words(words.data, starts, lengths, counts).hashes()
    return np.insert(hashes, text_ends, _BOUNDARY).view(np.int64), counts + 1


def _sample_within_byte_limit(labelled_df: DataFrame, max_bytes: int) -> DataFrame:
    """Sample distinct texts in hash order, up to ``max_bytes`` per class. The number of input ids must be bounded."""
    candidate = struct(
        "toxic",
        xxhash64("toxic", "text").alias("draw"),
        length("text").alias("size"),
        "text",
    )
    texts_df = (
        labelled_df.groupBy("id").agg(F.min(candidate).alias("one")).select("one.*")
    )
    texts_df = materialize(
        texts_df.where(col("size") <= max_bytes).dropDuplicates(["draw"]),
        "labelled-texts",
    )
    sizes = (
        texts_df.select("toxic", "draw", col("size").cast("long"))
        .toPandas()
        .sort_values("draw")
    )
    cutoffs = (
        sizes[sizes.groupby("toxic")["size"].cumsum() <= max_bytes]
        .groupby("toxic")["draw"]
        .max()
    )
    return texts_df.where(
        col("draw")
        <= lit([int(cutoffs.get(value, 0)) for value in (0, 1)])[col("toxic")]
    )


def _count_pairs(sample_df: DataFrame, piece_bytes: int) -> DataFrame:
    """Compute each bigram's ``count`` of distinct preceding tokens, and the portion of it from ``toxic`` texts."""

    def extract_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice, texts in text_portions(batch["text"]):
                tokens, counts = _tokens(texts, piece_bytes)
                previous = np.roll(tokens, 1)
                before = np.where(previous == _BOUNDARY, _BOUNDARY, np.roll(tokens, 2))
                yield before, previous, tokens, np.repeat(
                    batch["toxic"][row_slice].to_numpy(), counts
                )

    trigrams_df = map_batches(
        sample_df,
        extract_trigrams,
        "before bigint, previous bigint, token bigint, toxic int",
    )
    distinct_df = trigrams_df.groupBy("before", "previous", "token").agg(
        avg("toxic").alias("toxic")
    )
    return distinct_df.groupBy("previous", "token").agg(
        F.count("*").alias("count"), F.sum("toxic").alias("toxic")
    )


def _estimate_toxic_rate(
    trials: Column, prior: Column, settings: ToxicitySettings
) -> Column:
    """Return the ``toxic`` rate smoothed towards ``prior`` if the two differ significantly, otherwise ``prior``."""
    successes = col("toxic")
    low, high = (
        prior / (prior + (1 - prior) * settings.odds_ratio**sign) for sign in (1, -1)
    )
    clipped_rate = least(greatest(successes / trials, low), high)

    def g_term(observed: Column, prob: Column) -> Column:
        return when(observed > 0, observed * log(observed / (trials * prob))).otherwise(
            0.0
        )

    g_statistic = 2 * (
        g_term(successes, clipped_rate) + g_term(trials - successes, 1 - clipped_rate)
    )
    return when(
        g_statistic >= settings.evidence, (successes + prior) / (trials + 1)
    ).otherwise(prior)


def _estimate_model_tables(
    bigrams_df: DataFrame, settings: ToxicitySettings
) -> tuple[np.ndarray, ...]:
    """Estimate the ``ToxicityModel`` tables. Each class's counts are rescaled to the size of the full sample."""
    tokens_df = bigrams_df.groupBy("token").agg(
        F.count("*").alias("count"), expr("sum(toxic / count) AS toxic")
    )
    tokens_df = materialize(tokens_df, "continuations")
    base_rate = tokens_df.agg(
        (zeroifnull(F.sum("toxic")) + 0.5) / (zeroifnull(F.sum("count")) + 1)
    ).first()[0]
    tokens_df = tokens_df.withColumn(
        "share", _estimate_toxic_rate(col("count"), lit(base_rate), settings)
    )
    class_counts = {
        "ordinary": col("count") * (1 - col("share")) / (1 - base_rate),
        "toxic": col("count") * col("share") / base_rate,
    }

    informative_df = broadcast(
        tokens_df.where(col("share") != base_rate).select(
            "token", col("share").alias("inherited")
        )
    )
    prior_rate = coalesce("inherited", lit(base_rate))
    bigrams_df = bigrams_df.join(informative_df, "token", "left")
    bigrams_df = bigrams_df.withColumn(
        "share", _estimate_toxic_rate(col("count"), prior_rate, settings)
    )
    is_frequent = col("count") >= settings.min_count
    discounted_counts = {
        name: when(
            is_frequent, greatest(count - settings.discount, lit(0.0))
        ).otherwise(0.0)
        for name, count in class_counts.items()
    }
    contexts_df = bigrams_df.groupBy("previous").agg(
        *(
            F.sum(counts[name])
            for counts in (class_counts, discounted_counts)
            for name in _CLASSES
        )
    )

    (vocabulary,), continuations = _collect_arrays(
        tokens_df.select("token", *class_counts.values()), keys=1
    )
    (context,), context_sums = _collect_arrays(contexts_df, keys=1)
    frequent_df = bigrams_df.where(is_frequent).select(
        "previous", "token", *discounted_counts.values()
    )
    (previous, token), bigram_counts = _collect_arrays(frequent_df, keys=2)

    vocab_index = pd.Index(vocabulary)
    vocab_size = len(vocabulary) + 1
    discounted = np.vstack([np.maximum(continuations - settings.discount, 0), [0, 0]])
    discounted /= np.maximum(continuations.sum(axis=0), 1e-12)
    unigram = discounted + (1 - discounted.sum(axis=0)) / vocab_size
    totals, backoff = np.ones((vocab_size, 2)), np.ones((vocab_size, 2))
    totals[vocab_index.get_indexer(context)] = context_sums[:, :2]
    backoff[vocab_index.get_indexer(context)] = (
        1 - context_sums[:, 2:] / context_sums[:, :2]
    )
    previous = vocab_index.get_indexer(previous)
    token = vocab_index.get_indexer(token)
    seen = np.vstack([bigram_counts / totals[previous], [0, 0]])
    unigram, backoff, seen = (
        table.astype(np.float32) for table in (unigram, backoff, seen)
    )
    return vocabulary, unigram, backoff, previous * vocab_size + token, seen


def _collect_arrays(df: DataFrame, keys: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Collect the first ``keys`` columns as arrays and the rest as one matrix. The sample bounds the size of ``df``."""
    columns = [
        column.to_numpy()
        for column in df.toDF(*map(str, range(len(df.columns)))).toArrow().columns
    ]
    return columns[:keys], np.column_stack(columns[keys:])
