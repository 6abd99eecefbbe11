"""Score documents with a hidden Markov language model that is trained on the corpus itself.

Texts are tokenized once into materialized blocks. Each Baum-Welch pass reads all blocks and sums their expected counts.
The in-memory model has a fixed size: each frequent word has its own symbol, and rare words share one symbol per
suffix bucket. Rare words are distinguished by their counts in the full vocabulary, which stays distributed:

    P(word | state) = P(symbol | state) * P(word | symbol)
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    zeroifnull,
)

from magnetide.llm.arrays import (
    as_one_list,
    concat_columns,
    chunk_slices,
    concat_ranges,
    mix64,
    run_offsets,
)
from magnetide.llm.frames import Columns, batch_by_size, map_batches, map_cogroups
from magnetide.llm.hmm import HiddenMarkovModel
from magnetide.llm.words import split_words, text_bytes, text_portions
from magnetide.session import materialize

# The end-of-text token is the hash of the empty word, which never occurs in a text.
_END_TOKEN = 0
_SUFFIX_BYTES = 3
_TOKENS_PER_BATCH = 1 << 17
_BLOCKS_PER_TASK = 32

_BLOCK_SCHEMA = (
    "ids array<bigint>, training array<boolean>, lengths array<bigint>, tokens binary, "
    "words array<bigint>, endings array<int>, counts array<bigint>"
)
_SCORES_SCHEMA = "id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"


@dataclass(frozen=True)
class ModelSettings:
    """Model and training hyperparameters.

    Attributes:
        states: The number of hidden states.
        passes: The number of Baum-Welch passes over all training tokens.
        frequent_words: The number of words that get their own symbol.
        endings: The number of suffix hash buckets used as symbols for the remaining words.
        smoothing: Added to the count of every word, including the unknown word.
        stretch: The maximum training sequence length in tokens. Longer texts are split rather than truncated.
            Scoring never splits a text.
        block_tokens: The number of tokens at which a block is flushed.
    """

    states: int = 12
    passes: int = 8
    frequent_words: int = 1 << 14
    endings: int = 1 << 11
    smoothing: float = 0.1
    stretch: int = 256
    block_tokens: int = 1 << 21
    seed: int = 0


def score_documents(
    docs: DataFrame,
    training: Column,
    settings: ModelSettings = ModelSettings(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Train on the rows where ``training`` is true, and score every row.

    Texts are tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending an end-of-text token. Words
    are identified by a 64-bit hash. Returns each row's id, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (the log10 probability under a smoothed unigram model) and
    ``score`` (the exact log10 probability under the hidden Markov model).

    A null or empty text has only the end-of-text token. Rows where ``training`` is null are held out, and if there
    are no training rows, every token maps to the unknown word. Duplicate rows are each counted and scored, ids may
    be null, and other columns are ignored.
    """
    rows = docs.select(
        col(id_column).cast("long").alias("id"),
        coalesce(training, lit(False)).alias("training"),
        text_bytes(text).alias("text"),
    )
    blocks = map_batches(
        rows, lambda batches: _encode(batches, settings), _BLOCK_SCHEMA
    )
    blocks = materialize(
        blocks.withColumn("block", monotonically_increasing_id()), "token-blocks"
    )
    entries = posexplode(arrays_zip("words", "endings", "counts")).alias(
        "place", "entry"
    )
    block_words = blocks.select("block", entries).select("block", "place", "entry.*")
    block_words = block_words.toDF("block", "place", "word", "ending", "count")
    vocabulary = (
        block_words.where("count > 0")
        .groupBy("word", "ending")
        .agg(F.sum("count").alias("count"))
    )
    vocabulary = materialize(vocabulary, "vocabulary")

    symbols = _Symbols.of(vocabulary, settings)
    model = HiddenMarkovModel.initial(symbols.counts, settings.states, settings.seed)
    # Limit the number of tasks, since each emits counts as large as the model regardless of how many blocks it reads.
    num_tasks = max(
        2 * docs.sparkSession.sparkContext.defaultParallelism,
        blocks.count() // _BLOCKS_PER_TASK,
    )
    for _ in range(settings.passes):
        model = _expected_counts(
            blocks.coalesce(num_tasks), symbols, model, settings.stretch
        ).normalized()

    # Every task already has the frequent words' counts, so exclude them from the join to avoid hot keys.
    # Keep the end-of-text token so that no block has an empty side in the cogroup.
    frequent_words = broadcast(
        docs.sparkSession.createDataFrame(
            pa.table({"word": symbols.words[symbols.words != _END_TOKEN]})
        )
    )
    rare_words = block_words.select("block", "place", "word").join(
        frequent_words, "word", "left_anti"
    )
    counts = rare_words.join(vocabulary, "word", "left").select(
        "block", "place", zeroifnull("count").alias("count")
    )

    def score_block(block: pa.Table, rare_counts: pa.Table) -> Columns:
        return _score(
            _Block.of(block, 0), rare_counts, symbols, model, settings.smoothing
        )

    return map_cogroups(
        blocks.drop("counts"), counts, ["block"], score_block, _SCORES_SCHEMA
    ).withColumnRenamed("id", id_column)


class _Block(NamedTuple):
    """A block of dictionary-encoded documents, whose ``tokens`` index into the block's own ``words``."""

    ids: pa.Array
    training: np.ndarray
    lengths: np.ndarray
    words: np.ndarray
    endings: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, blocks: pa.Table | pa.RecordBatch, row: int) -> "_Block":
        training, lengths, words, suffix_buckets = (
            blocks[name][row].values.to_numpy(zero_copy_only=False)
            for name in ("training", "lengths", "words", "endings")
        )
        byte_planes = pa.decompress(
            blocks["tokens"][row].as_buffer(), 4 * int(lengths.sum()), codec="zstd"
        )
        tokens = (
            np.column_stack(list(np.frombuffer(byte_planes, np.uint8).reshape(4, -1)))
            .view("<i4")
            .ravel()
        )
        return cls(
            blocks["ids"][row].values, training, lengths, words, suffix_buckets, tokens
        )


class _Symbols(NamedTuple):
    """The symbol table: the frequent ``words``, and each symbol's training token count and distinct word count."""

    words: np.ndarray
    counts: np.ndarray
    kinds: np.ndarray

    @classmethod
    def of(cls, vocabulary: DataFrame, settings: ModelSettings) -> "_Symbols":
        top_words = _get_most_frequent_words(vocabulary, settings.frequent_words)
        words, suffix_buckets, counts = (
            top_words[name].to_numpy() for name in ("word", "ending", "count")
        )
        bucket_counts = np.zeros((2, settings.endings), np.int64)
        for bucket, num_tokens, num_words in (
            vocabulary.groupBy("ending").agg(F.sum("count"), count("*")).collect()
        ):
            bucket_counts[:, bucket] = num_tokens, num_words
        np.subtract.at(bucket_counts[0], suffix_buckets, counts)
        np.subtract.at(bucket_counts[1], suffix_buckets, 1)
        return cls(
            words,
            np.append(counts, bucket_counts[0]),
            np.append(np.ones_like(counts), bucket_counts[1]),
        )

    def of_words(self, block: _Block) -> np.ndarray:
        frequent_indices = pd.Index(self.words).get_indexer(block.words)
        return np.where(
            frequent_indices >= 0, frequent_indices, len(self.words) + block.endings
        ).astype(np.int32)


def _get_most_frequent_words(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Return the ``limit`` most frequent words, using a histogram of counts to prune most words before sorting."""
    histogram = (
        vocabulary.groupBy(floor(8 * log2("count")))
        .agg(F.min("count"), count("*"))
        .collect()
    )
    min_count, cumulative_words = 0, 0
    for _, min_count, num_words in sorted(histogram, reverse=True):
        if (cumulative_words := cumulative_words + num_words) >= limit:
            break
    return (
        vocabulary.where(col("count") >= min_count)
        .orderBy(desc("count"), "word")
        .limit(limit)
        .toArrow()
    )


def _tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Tokenize rows in chunks, yielding their ids, training flags and lengths, then each token's hash and suffix."""
    for batch in batches:
        for rows, texts in text_portions(batch["text"]):
            words = split_words(texts)
            text_ends = np.cumsum(words.counts)
            tokens = np.insert(words.hashes(), text_ends, _END_TOKEN), np.insert(
                words.tails(_SUFFIX_BYTES), text_ends, 0
            )
            yield batch["id"][rows], batch["training"][rows].to_numpy(
                zero_copy_only=False
            ), words.counts + 1, *tokens


def _encode(
    batches: Iterator[pa.RecordBatch], settings: ModelSettings
) -> Iterator[Columns]:
    """Dictionary-encode the texts into ``_BLOCK_SCHEMA`` rows of about ``settings.block_tokens`` tokens each."""
    for chunks in batch_by_size(
        _tokenize(batches), lambda chunk: len(chunk[-1]), settings.block_tokens
    ):
        ids, training, lengths, hashes, suffixes = concat_columns(chunks)
        tokens, words = pd.factorize(hashes)
        word_suffixes = np.empty(len(words), np.uint64)
        word_suffixes[tokens] = suffixes
        suffix_buckets = (mix64(word_suffixes) % np.uint64(settings.endings)).astype(
            np.int32
        )
        counts = np.bincount(tokens[np.repeat(training, lengths)], minlength=len(words))
        # Frequent words appear early and get small codes, so the high byte planes compress well.
        byte_planes = tokens.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()
        documents = map(as_one_list, (ids, training, lengths))
        vocabulary = map(as_one_list, (words.view(np.int64), suffix_buckets, counts))
        yield *documents, [
            pa.compress(byte_planes, codec="zstd", asbytes=True)
        ], *vocabulary


def _expected_counts(
    blocks: DataFrame, symbols: _Symbols, model: HiddenMarkovModel, max_length: int
) -> HiddenMarkovModel:
    """Run the E-step: each task sums its blocks' expected counts, then Spark aggregates the partial sums by row."""
    shape = np.vstack(model).shape
    state_columns = [f"state_{state}" for state in range(shape[1])]

    def compute_partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = np.zeros(shape)
        for block in (
            _Block.of(batch, row) for batch in batches for row in range(len(batch))
        ):
            observations = symbols.of_words(block)[
                block.tokens[np.repeat(block.training, block.lengths)]
            ]
            doc_lengths = block.lengths[block.training]
            num_sequences = -(-doc_lengths // max_length)
            lengths = np.minimum(
                np.repeat(doc_lengths, num_sequences)
                - max_length * concat_ranges(0, num_sequences),
                max_length,
            )
            offsets = run_offsets(lengths)
            for chunk in chunk_slices(lengths, _TOKENS_PER_BATCH):
                totals += np.vstack(
                    model.expected_counts(
                        observations[offsets[chunk.start] :], lengths[chunk]
                    )
                )
        nonzero_rows = np.flatnonzero(totals.any(axis=1))
        yield nonzero_rows, *totals[nonzero_rows].T

    schema = ", ".join(["row bigint", *(f"{name} double" for name in state_columns)])
    summed = (
        map_batches(blocks.drop("counts", "block"), compute_partial_counts, schema)
        .groupBy("row")
        .sum(*state_columns)
        .toArrow()
    )
    totals = np.zeros(shape)
    totals[summed["row"].to_numpy()] = np.column_stack(
        [column.to_numpy() for column in summed.columns[1:]]
    )
    return HiddenMarkovModel.from_rows(totals)


def _score(
    block: _Block,
    rare_counts: pa.Table,
    symbols: _Symbols,
    model: HiddenMarkovModel,
    smoothing: float,
) -> Columns:
    symbol_ids = symbols.of_words(block)
    counts = symbols.counts[symbol_ids]
    counts[rare_counts["place"].to_numpy()] = rare_counts["count"].to_numpy()
    train_tokens = symbols.counts.sum()
    vocabulary_size = symbols.kinds.sum()
    p_word = (counts + smoothing) / (train_tokens + smoothing * (vocabulary_size + 1))
    p_word_given_symbol = (counts + smoothing) / (
        symbols.counts[symbol_ids] + smoothing * (symbols.kinds[symbol_ids] + 1)
    )
    p_word_given_symbol[symbol_ids < len(symbols.words)] = 1

    def sum_by_document(word_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(word_values[block.tokens], run_offsets(block.lengths))

    base_scores = sum_by_document(np.log10(p_word))
    hmm_scores = (
        model.log10_likelihoods(symbol_ids[block.tokens], block.lengths)
        if train_tokens
        else base_scores
    )
    token_counts = (
        block.lengths,
        sum_by_document(np.sign(counts)),
        np.full(len(base_scores), train_tokens),
    )
    return (
        block.ids,
        ~block.training,
        *token_counts,
        base_scores,
        hmm_scores + sum_by_document(np.log10(p_word_given_symbol)),
    )
