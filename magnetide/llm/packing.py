"""Pack tokenized examples into training sequences using vector bin packing.

Each sequence has a limit on tokens, segments and loss tokens. The dot-product heuristic (Panigrahy et al., 2011)
greedily picks the piece whose demand vector best aligns with the remaining capacity. Each task tokenizes and packs
its own partition, one bounded pool of examples at a time, so tokens are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    struct,
)

from magnetide.llm.arrays import concat_columns, run_offsets
from magnetide.llm.frames import Columns, batch_by_size, map_batches
from magnetide.llm.tokenizing import TextEncoder
from magnetide.llm.words import text_bytes, text_portions

# A pool is packed once it reaches either limit. Only its last sequence can be left nearly empty.
POOL_TOKENS = 1 << 21
POOL_EXAMPLES = 1 << 13

_PIECE_SCHEMA = (
    "id bigint, start bigint, length bigint, loss_tokens bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("Every limit must be at least 1.")


class Piece(NamedTuple):
    """A contiguous span of an example's tokens. The first ``unscored`` are prompt tokens, masked from the loss."""

    example: int
    start: int
    length: int
    unscored: int

    def demand(self) -> tuple[int, int, int]:
        """Return the capacity this piece requires, as (tokens, segments, loss tokens)."""
        return self.length, 1, self.length - self.unscored

    def cut(self, tokens: int, loss_tokens: int) -> tuple["Piece", "Piece"]:
        """Split into the longest prefix within both limits and the remainder, which may be empty."""
        length = min(self.length, tokens, self.unscored + loss_tokens)
        head = Piece(self.example, self.start, length, min(self.unscored, length))
        return head, Piece(
            self.example,
            self.start + length,
            self.length - length,
            self.unscored - head.unscored,
        )


def pack_examples(
    docs: DataFrame,
    tokenizer: str | Path,
    *,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    max_padding: float = 0.01,
    id_column: str = "doc_id",
    text: str = "text",
    prompt: str | None = None,
) -> DataFrame:
    """Tokenize the input rows and pack them into sequences, returning one row per piece.

    An example is its ``prompt`` tokens (masked from the loss), then its text tokens, then ``end_id``. Each token
    belongs to exactly one piece. A piece has the row's id, ``start`` (its token offset in the example), ``length``,
    ``loss_tokens`` (counted from its end), ``doc_tokens``, ``sequence_id``, ``offset`` (contiguous from 0) and ``ids``
    (little-endian unsigned 32-bit integers). Sequence ids are unique, but not consecutive.
    Packing depends on row order within partitions, so use a stored table for reproducible results.

    Null or empty text produces only ``end_id``. Duplicate rows are packed separately, row ids may be null, and other
    columns are ignored. When pieces score equally, the earlier one is placed first.

    Args:
        tokenizer: Path to a ``tokenizers`` library file. It only needs to exist on the submitting machine.
        max_padding: An example is split if it exceeds an empty sequence, or if nothing fits whole into a sequence
            with more than this fraction of its tokens unused. Set to 1 to keep examples whole wherever possible.
    """
    # Workers cache broadcast values across tasks, so storing the encoder here also preserves its word cache.
    shared = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer).read_text(encoding="utf-8")}
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if "encoder" not in shared.value:
            shared.value["encoder"] = TextEncoder(shared.value["definition"])
        base_sequence_id = TaskContext.get().partitionId() << 32
        for chunks in batch_by_size(
            _tokenize(batches, shared.value["encoder"], end_id),
            _Examples.share_of_pool,
            1,
        ):
            pool = _Examples(*concat_columns(chunks))
            placements = fill_sequences(
                pool.lengths, pool.prompt_lengths, limits, max_padding
            )
            sorted_pieces = sorted(
                (*piece, sequence, offset) for sequence, offset, piece in placements
            )
            example, start, length, prompt_length, sequence, offset = np.array(
                sorted_pieces
            ).T
            # The sorted pieces are contiguous in the pool's token buffer, which allows a zero-copy Arrow array.
            byte_offsets = np.append(0, 4 * np.cumsum(length)).astype(np.int32)
            ids = pa.Array.from_buffers(
                pa.binary(),
                len(length),
                [None, *map(pa.py_buffer, (byte_offsets, pool.tokens))],
            )
            token_counts = length, length - prompt_length, pool.lengths[example]
            yield pool.row_ids.take(
                example
            ), start, *token_counts, base_sequence_id + sequence, offset, ids
            base_sequence_id += sequence.max() + 1

    examples = docs.select(
        col(id_column).cast("long").alias("id"),
        text_bytes(text).alias("text"),
        *([text_bytes(prompt).alias("prompt")] if prompt else []),
    )
    return map_batches(examples, pack_partition, _PIECE_SCHEMA).withColumnRenamed(
        "id", id_column
    )


def assemble_sequences(
    pieces: DataFrame, *, tokens: int = SequenceLimits.tokens, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``ids`` padded to ``tokens`` and per-segment ``lengths`` and ``loss_tokens``."""
    segments = array_sort(
        collect_list(struct("offset", "length", "loss_tokens", "ids"))
    )
    token_ids = aggregate("segments.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        pieces.groupBy("sequence_id")
        .agg(segments.alias("segments"))
        .select(
            "sequence_id",
            rpad(token_ids, 4 * tokens, lit(pad_id.to_bytes(4, "little"))).alias("ids"),
            col("segments.length").alias("lengths"),
            col("segments.loss_tokens").alias("loss_tokens"),
        )
    )


def fill_sequences(
    lengths: np.ndarray,
    prompt_lengths: np.ndarray,
    limits: SequenceLimits,
    max_padding: float,
) -> Iterator[tuple[int, int, Piece]]:
    """Pack one pool of examples, yielding (sequence index, offset in sequence, piece) for each piece."""
    pieces = []
    for example, (length, prompt_length) in enumerate(
        zip(lengths.tolist(), prompt_lengths.tolist(), strict=True)
    ):
        rest = Piece(example, 0, length, prompt_length)
        while rest.length:
            head, rest = rest.cut(limits.tokens, limits.loss_tokens)
            pieces.append(head)

    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    demands = np.array([piece.demand() for piece in pieces], float).T.copy()
    # Normalize demand and remaining capacity by each limit, and weight each dimension by the pool's total demand.
    weights = demands.sum(axis=1) / capacity**3
    num_pending = len(pieces)
    for sequence in count():
        remaining = capacity.copy()
        while num_pending and remaining.all():
            # Placed pieces have their demand zeroed, so they score 0.
            scores = (weights * remaining) @ demands
            feasible_scores = scores * (
                (demands[0] <= remaining[0]) & (demands[2] <= remaining[2])
            )
            if feasible_scores[best := feasible_scores.argmax()]:
                piece, demands[:, best] = pieces[best], 0
                num_pending -= 1
            elif remaining[0] > max_padding * limits.tokens:
                best = scores.argmax()
                piece, pieces[best] = pieces[best].cut(
                    int(remaining[0]), int(remaining[2])
                )
                demands[:, best] = pieces[best].demand()
            else:
                break
            yield sequence, limits.tokens - int(remaining[0]), piece
            remaining -= piece.demand()
        if not num_pending:
            return


class _Examples(NamedTuple):
    row_ids: pa.Array
    tokens: np.ndarray
    lengths: np.ndarray
    prompt_lengths: np.ndarray

    def share_of_pool(self) -> float:
        return max(len(self.tokens) / POOL_TOKENS, len(self.lengths) / POOL_EXAMPLES)


def _tokenize(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, end_id: int
) -> Iterator[_Examples]:
    for batch in batches:
        for rows, texts in text_portions(batch["text"]):
            tokens, lengths = encoder.encode(texts)
            tokens = np.insert(tokens, np.cumsum(lengths), end_id)
            lengths = lengths + 1
            prompt_lengths = np.zeros_like(lengths)
            if "prompt" in batch.column_names:
                prompt_tokens, prompt_lengths = encoder.encode(
                    batch["prompt"][rows].to_pylist()
                )
                tokens = np.insert(
                    tokens,
                    np.repeat(run_offsets(lengths), prompt_lengths),
                    prompt_tokens,
                )
            yield _Examples(
                batch["id"][rows], tokens, prompt_lengths + lengths, prompt_lengths
            )
