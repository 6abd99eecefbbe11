"""Distributed training of gradient-boosted trees on a Spark DataFrame.

MLlib's boosted trees lack L2 regularization and early-stopping patience, and run a job for every level of every tree:
3,000 for one storm model. Here the rows are binned and randomly partitioned into blocks of bounded size, which are
cached once, and each job runs one of the training passes described in ``passes``.

Blocks are RDDs because they carry arrays between passes. A pass rewrites only the rows' odds. Everything is a
deterministic function of the input, so lost partitions are recomputed from the latest checkpoint of the odds.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, product
from operator import itemgetter
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from magnetide.functions.columns import quoted
from magnetide.models.ensemble import DEFAULT_SETTINGS, BoostingSettings, TreeModel
from magnetide.models.passes import (
    Block,
    BlockLayout,
    PassResult,
    PassPlan,
    add_reports,
    advance,
    train_models,
)
from magnetide.models.trees import Quantiles, as_matrix, to_bins
from magnetide.session import enable_checkpoints, run_concurrently

T = TypeVar("T")

# Rows per block when splits are chosen from all rows. Does not affect the model.
SUMMED_BLOCK_ROWS = 20_000
# Use one task per block up to ``FEW_TASKS`` blocks. Beyond that, each task processes about ``TASK_ROWS`` rows.
FEW_TASKS = 64
MAX_TASKS = 20_000
TASK_ROWS = 250_000
PASSES_PER_CHECKPOINT = 12
# Tree-reduce fan-in: executors merge task results in groups of this size until at most this many remain to collect.
_RESULTS_PER_MERGE = 16


@dataclass(frozen=True)
class ModelSpec:
    """A model to fit on rows matching ``train``, with early stopping on the remaining rows matching ``holdout``."""

    features: Sequence[str]
    label: str
    train: Column
    holdout: Column
    settings: BoostingSettings = DEFAULT_SETTINGS

    @property
    def held_out(self) -> Column:
        """Holdout flag: 0 for training rows, 1 for holdout rows and null for unused rows."""
        return when(self.train, 0).when(self.holdout, 1).alias("_held_out")


def fit_boosted_trees(
    rows: DataFrame, specs: Sequence[ModelSpec], *, row_key: Sequence[str]
) -> list[TreeModel]:
    """Fit class-balanced models on one DataFrame. Models with the same rows and bins share blocks and passes.

    Each model depends only on its rows and settings, not on the input partitioning, the cluster size or the other
    models. Without holdout rows, early stopping uses the training loss. Labels must be 0 or 1.

    Args:
        row_key: Columns that identify a row; hashed with the seed to assign it to a block.
    """
    spec_groups = defaultdict(dict)
    for model_id, spec in enumerate(specs):
        split_key = str(spec.held_out), rows.select(spec.held_out).semanticHash()
        spec_groups[
            split_key, spec.settings.bins, spec.settings.split_rows, spec.settings.seed
        ][model_id] = spec
    fit_fns = (
        partial(_fit_jointly, rows, group, row_key) for group in spec_groups.values()
    )
    models = {
        model_id: model
        for fitted in run_concurrently(rows.sparkSession, *fit_fns)
        for model_id, model in fitted.items()
    }
    return [models[model_id] for model_id in range(len(specs))]


def fit_in_task(
    rows: pa.Table,
    features: Sequence[str],
    label: str,
    num_train_rows: int,
    settings: BoostingSettings,
) -> TreeModel:
    """Fit the same model as ``fit_boosted_trees`` within a single task, for training many groups in parallel.

    Args:
        rows: One group after ``with_random_key``. The first ``num_train_rows`` are training rows, the rest holdout.
    """
    is_holdout = np.arange(len(rows)) >= num_train_rows
    class_counts = np.bincount(
        2 * is_holdout + rows[label].to_numpy(), minlength=4
    ).reshape(2, 2)
    if not class_counts[0].all():
        return TreeModel.of_one_class(features, settings, storms=class_counts[0, 1])

    num_blocks = _count_blocks(class_counts, settings)
    random_keys = rows["_lot"].to_numpy()
    columns = as_matrix(rows.select(features).columns)
    order = np.argsort(random_keys)
    edges = Quantiles.of(columns[:, :num_train_rows]).edges(settings.bins)
    codes = np.vstack(
        [is_holdout, rows[label].to_numpy().astype(np.uint8), to_bins(columns, edges)]
    )
    parts = (
        codes.take(order[random_keys[order] % num_blocks == i], axis=1)
        for i in range(num_blocks)
    )
    blocks = [
        Block.of(i, num_blocks, part, len(features)) for i, part in enumerate(parts)
    ]
    odds = [{}] * num_blocks

    def run_pass(work: dict[int, PassPlan]) -> dict[int, PassResult]:
        odds[:], results = zip(
            *map(partial(advance, work=work), blocks, odds), strict=True
        )
        return reduce(add_reports, results)

    return train_models(
        {
            0: BlockLayout(
                features, list(range(len(features))), 0, class_counts, settings
            )
        },
        edges,
        run_pass,
    )[0]


def with_random_key(rows: DataFrame, row_key: Sequence[str], seed: int) -> DataFrame:
    """Add ``_lot``, a deterministic pseudorandom key hashed from the seed and row key."""
    return rows.withColumn("_lot", xxhash64(lit(seed), *row_key))


def _fit_jointly(
    rows: DataFrame, specs: dict[int, ModelSpec], row_key: Sequence[str]
) -> dict[int, TreeModel]:
    base_spec = next(iter(specs.values()))
    labels = list(dict.fromkeys(spec.label for spec in specs.values()))
    features = list(
        dict.fromkeys(name for spec in specs.values() for name in spec.features)
    )
    df = rows.select("*", base_spec.held_out).dropna(subset="_held_out")
    predicates = [
        f"_held_out = {split} AND {quoted(name)} = {value}"
        for name, split, value in product(labels, (0, 1), (0, 1))
    ]
    num_rows, *counts = df.selectExpr(
        "count(*)", *(f"count_if({predicate})" for predicate in predicates)
    ).first()
    class_counts = np.reshape(counts, (-1, 2, 2))
    if (class_counts.sum(axis=(1, 2)) != num_rows).any():
        raise ValueError(f"Every value of {', '.join(labels)} must be 0 or 1.")

    models, layouts = {}, {}
    for model_id, spec in specs.items():
        label_index = labels.index(spec.label)
        feature_indices = list(map(features.index, spec.features))
        if class_counts[label_index, 0].all():
            layouts[model_id] = BlockLayout(
                spec.features,
                feature_indices,
                label_index,
                class_counts[label_index],
                spec.settings,
            )
        else:
            models[model_id] = TreeModel.of_one_class(
                spec.features, spec.settings, storms=class_counts[label_index, 0, 1]
            )
    if not layouts:
        return models

    enable_checkpoints(rows.sparkSession)
    num_blocks = _count_blocks(class_counts[0], base_spec.settings)
    num_partitions = min(num_blocks, max(FEW_TASKS, num_rows // TASK_ROWS), MAX_TASKS)
    edges = _compute_quantiles(df.filter("_held_out = 0"), features).edges(
        base_spec.settings.bins
    )
    binned_df = _bin_features(
        with_random_key(df, row_key, base_spec.settings.seed),
        ["_held_out", *labels],
        features,
        edges,
    )
    blocks_rdd = _partition_into_blocks(
        binned_df, 1 + len(labels) + len(features), num_blocks, num_partitions
    )
    with closing(
        _CachedBlocks(
            blocks_rdd.map(
                lambda pair: Block.of(pair[0], num_blocks, pair[1], len(features))
            )
        )
    ) as cached:
        return models | train_models(layouts, edges, cached.run_pass)


def _count_blocks(class_counts: np.ndarray, settings: BoostingSettings) -> int:
    """Return the block count that keeps the expected training and holdout rows per block each within the limit."""
    return math.ceil(
        class_counts.sum(axis=1).max() / (settings.split_rows or SUMMED_BLOCK_ROWS)
    )


def _as_doubles(names: Sequence[str]) -> list[Column]:
    return [
        col(quoted(name)).cast("double").alias(f"_{index}")
        for index, name in enumerate(names)
    ]


def _compute_quantiles(rows: DataFrame, features: Sequence[str]) -> Quantiles:
    """Compute feature quantiles over all rows by merging per-partition summaries."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_summaries = (Quantiles.of(as_matrix(batch.columns)) for batch in batches)
        summary = reduce(
            Quantiles.merge, batch_summaries, Quantiles.of(np.empty((len(features), 0)))
        )
        yield pa.record_batch({"summary": [cloudpickle.dumps(summary)]})

    summaries_df = rows.select(_as_doubles(features)).mapInArrow(
        summarize, "summary binary"
    )
    return _reduce_in_order(
        summaries_df.rdd.map(lambda row: cloudpickle.loads(row.summary)),
        Quantiles.merge,
    )


def _bin_features(
    rows: DataFrame, flags: Sequence[str], features: Sequence[str], edges: np.ndarray
) -> DataFrame:
    """Encode each row as its ``_lot`` key and ``codes``: one byte per flag, then one byte per feature's bin index."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flag_values, feature_values = np.split(
                as_matrix(batch.columns[1:]), [len(flags)]
            )
            matrix = np.vstack(
                [flag_values.astype(np.uint8), to_bins(feature_values, edges)]
            )
            codes = pa.Array.from_buffers(
                pa.binary(len(matrix)),
                len(batch),
                [None, pa.py_buffer(matrix.T.tobytes())],
            )
            yield pa.record_batch(
                {"_lot": batch["_lot"], "codes": codes.cast(pa.binary())}
            )

    return rows.select("_lot", *_as_doubles([*flags, *features])).mapInArrow(
        encode, "_lot bigint, codes binary"
    )


def _partition_into_blocks(
    binned_df: DataFrame, width: int, num_blocks: int, num_partitions: int
) -> RDD:
    """Partition binned rows by random key into (block id, matrix) pairs. A matrix has ``width`` rows, one per code."""

    # Pack Arrow batch slices as binary values to avoid pickling row by row when converting to an RDD.
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_ids, starts = np.unique(
                batch["_lot"].to_numpy() % num_blocks, return_index=True
            )
            codes = batch["codes"].cast(pa.binary(width))
            values = np.frombuffer(
                codes.buffers()[1], np.uint8, len(codes) * width, codes.offset * width
            )
            parts = [part.tobytes() for part in np.split(values, starts[1:] * width)]
            yield pa.record_batch({"number": block_ids, "part": parts})

    def unpack(packed: Iterable[Row]) -> Iterator[tuple[int, np.ndarray]]:
        for block_id, group in groupby(packed, lambda row: row.number):
            yield block_id, np.frombuffer(
                b"".join(row.part for row in group), np.uint8
            ).reshape(-1, width).T

    block_id_col = pmod("_lot", num_blocks).cast("int")
    return (
        binned_df.repartitionById(num_partitions, block_id_col)
        .sortWithinPartitions(block_id_col, "_lot")
        .mapInArrow(pack, "number bigint, part binary")
        .rdd.mapPartitions(unpack)
    )


def _reduce_in_order(results: RDD, merge: Callable[[T, T], T]) -> T:
    """Tree-reduce in a fixed order, so floating-point rounding does not depend on task completion order."""

    def merge_by_index(indexed: Iterable[tuple[int, T]]) -> T:
        return reduce(merge, map(itemgetter(1), sorted(indexed, key=itemgetter(0))))

    merged = results.mapPartitionsWithIndex(
        lambda index, partition: [(index, reduce(merge, partition))]
    )
    while (num_partitions := merged.getNumPartitions()) > _RESULTS_PER_MERGE:
        groups = merged.groupBy(
            lambda kv: kv[0] // _RESULTS_PER_MERGE,
            math.ceil(num_partitions / _RESULTS_PER_MERGE),
        )
        merged = groups.mapValues(merge_by_index)
    return merge_by_index(merged.collect())


def _reserialize_unbatched(rdd: RDD) -> RDD:
    """Prepare an RDD for ``zip``, which otherwise reserializes each side in its own Python worker in batches of 100."""
    return rdd._reserialize(BatchedSerializer(CPickleSerializer(), 1))


class _CachedBlocks:
    """Caches the blocks of a training run along with their odds, which are replaced on every pass."""

    def __init__(self, blocks: RDD):
        self._blocks = _reserialize_unbatched(blocks).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        self._states = blocks.context.emptyRDD()
        self._passes = 0

    def run_pass(self, work: dict[int, PassPlan]) -> dict[int, PassResult]:
        """Run one pass over all blocks in a single Spark job and aggregate the results."""
        previous_states = self._states
        if self._passes:
            updated = self._blocks.zip(previous_states).map(
                lambda pair: advance(pair[0], pair[1][0], work)
            )
        else:
            updated = self._blocks.map(lambda block: advance(block, {}, work))
        self._states, self._passes = (
            _reserialize_unbatched(updated).persist(StorageLevel.MEMORY_AND_DISK),
            self._passes + 1,
        )
        if self._passes % PASSES_PER_CHECKPOINT == 0:
            self._states.checkpoint()
        results = _reduce_in_order(self._states.values(), add_reports)
        previous_states.unpersist()
        return results

    def close(self) -> None:
        """Unpersist the cached RDDs."""
        self._states.unpersist()
        self._blocks.unpersist()
