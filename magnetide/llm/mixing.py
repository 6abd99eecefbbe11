"""Mix the sources of a corpus to target weights using balanced sampling of whole documents.

If a source's target is 1.4 times its word count, each document is included once, and again with probability 0.4.
The cube method draws that sample so that both its word and document counts match their expected values, whereas
independent sampling would only match them on average.
"""

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    isnull,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
)

from magnetide.functions.columns import quoted, safe_divide
from magnetide.llm import cube
from magnetide.llm.frames import (
    Columns,
    fingerprint,
    join_lookup,
    map_groups,
    salt_for_key,
    num_salts,
)
from magnetide.llm.words import WORD_PATTERN
from magnetide.operators.ordering import with_time_index
from magnetide.operators.rows import union_all
from magnetide.session import materialize

Weights = Mapping[str | None, float] | Sequence[float]

# Approximate documents per flight-phase group (all from one source), and undecided units carried to the next level.
FLIGHT_SIZE = 256
_CARRYOVER_UNITS = 8

# The landing phase is retried if it misses a source's target by more than this fraction.
_TOLERANCE = 0.005

_UNIT_SCHEMA = (
    "source_number bigint, flight bigint, flights bigint, row_key struct<high: bigint, low: bigint>, "
    "doc_id bigint, size bigint, tolerance double, probability double"
)


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_repeats: int = 1,
    seed: int = 0,
    id_column: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Compute how many copies of each row to include in the mix.

    Returns each row's ID, ``source``, ``size`` in words, ``source_size``, its source's ``target``, ``copies``
    and ``row_key``, a hash of ID, source and text. A source deviates from its target by at most half a document.
    The result depends on the rows and the seed, not on row order or partitioning.

    A null text has size 0, and null is treated as its own source. A source with no words or weight has target 0 and
    is not sampled. Duplicate rows are sampled individually, IDs may be null, and other columns are ignored.

    Args:
        weights: A mapping from source to weight, where missing sources default to 0; or a sequence of weights
            cycled over the sources in code point order, nulls last.
        budget: The size of the mix, as a multiple of the total word count.
        max_repeats: The maximum copies per document. A capped source's shortfall is redistributed to the others.
    """
    doc_sizes = docs.select(
        fingerprint(id_column, source, text).alias("row_key"),
        col(id_column).cast("long").alias("doc_id"),
        col(source).cast("string").alias("source"),
        coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size"),
    )
    doc_sizes = materialize(doc_sizes, "sizes")
    sources = materialize(
        allocate_source_targets(
            doc_sizes, weights, budget=budget, max_repeats=max_repeats
        ),
        "sources",
    )

    sampling_rate = least(
        safe_divide(col("target"), col("source_size")), lit(max_repeats)
    )
    # Wrap the join key in a struct to make the join null-safe.
    join_inputs = (
        df.withColumn("source", struct("source"))
        for df in (_number_duplicates(doc_sizes), sources)
    )
    units = join_lookup(*join_inputs, "source")
    group_count = num_salts(col("documents"), FLIGHT_SIZE)
    units = units.select(
        "source_number",
        salt_for_key(struct("row_key", "copy"), group_count).alias("flight"),
        group_count.alias("flights"),
        "row_key",
        "doc_id",
        "size",
        (col("target") * _TOLERANCE).alias("tolerance"),
        (sampling_rate - floor(sampling_rate)).alias("probability"),
    )
    sampled = _draw_balanced_sample(
        units, sources.agg(F.max(group_count)).first()[0] or 1, seed
    )
    return join_lookup(sampled, sources, "source_number").select(
        col("doc_id").alias(id_column),
        "source",
        "size",
        "source_size",
        "target",
        (floor(sampling_rate) + col("probability")).cast("int").alias("copies"),
        "row_key",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    source: str = "source",
    **plan_kwargs,
) -> DataFrame:
    """Return the mixed corpus: each row of ``docs``, unchanged, repeated as many times as ``plan_mix`` specifies.

    Each partition is sorted by copy number to keep repeats far apart. Rows with the same ID, source and text are
    deduplicated, and one representative row is used for all their copies.
    """
    plan = plan_mix(
        docs, weights, id_column=id_column, text=text, source=source, **plan_kwargs
    )
    copy_counts = (
        plan.filter("copies > 0")
        .groupBy("row_key")
        .agg(F.sum("copies").alias("copies"))
    )
    keyed_docs = docs.select(
        fingerprint(id_column, source, text).alias("row_key"),
        struct(*map(quoted, docs.columns)).alias("row"),
    )
    selected_docs = keyed_docs.dropDuplicates(["row_key"]).join(copy_counts, "row_key")
    copies = selected_docs.withColumn("copy", explode(sequence(lit(1), "copies")))
    return copies.sortWithinPartitions("copy", "row_key").select("row.*")


def allocate_source_targets(
    doc_sizes: DataFrame, weights: Weights, *, budget: float, max_repeats: int
) -> DataFrame:
    """Allocate the budget by weight, capping each source at its limit and redistributing the excess to the others."""
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    numbered = with_time_index(
        totals.withColumn("unnamed", isnull("source")),
        ts="unnamed",
        tiebreak=["source"],
    )
    sources = numbered.select(*totals.columns, col("row_index").alias("source_number"))
    weight = _source_weight(weights)
    limit = col("source_size") * float(max_repeats)

    # Water-filling: the level (words per unit of weight) only increases, and converges once no new source is capped.
    level = 0.0
    while True:
        is_capped = weight * level >= limit
        remaining_budget = F.sum("source_size") * budget - F.sum(
            when(is_capped, limit).otherwise(0.0)
        )
        next_level = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", least(weight * level, limit))
        level = next_level


def _source_weight(weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and no negative one.")
    if not isinstance(weights, Mapping):
        return get(
            lit([float(value) for value in values]),
            (col("source_number") % len(values)).cast("int"),
        )
    cases = [
        when(col("source").eqNullSafe(lit(name)), float(value))
        for name, value in weights.items()
    ]
    return coalesce(*cases, lit(0.0))


def _number_duplicates(doc_sizes: DataFrame) -> DataFrame:
    """Number exact duplicate rows so that they are distributed across flight-phase groups without skew."""
    row_counts = doc_sizes.groupBy(*doc_sizes.columns).count()
    return row_counts.withColumn("copy", explode(sequence(lit(1), "count")))


def _draw_balanced_sample(units: DataFrame, max_groups: int, seed: int) -> DataFrame:
    """Draw a balanced sample by applying the cube method hierarchically.

    Runs the flight phase on small groups and merges their undecided units into fewer groups. Once a source has a
    single group, the landing phase decides its remaining units.
    """
    fan_in = FLIGHT_SIZE // _CARRYOVER_UNITS

    def sample_group(group: pa.Table) -> Columns:
        high, low = (half.to_numpy() for half in group["row_key"].flatten())
        order = np.lexsort((low, high, -group["size"].to_numpy()))
        group, seeds = group.take(order), high[order].view(np.uint64) ^ np.uint64(
            seed * 0x9E3779B1 % 2**64
        )
        sizes = group["size"].to_numpy()
        probabilities = group["probability"].to_numpy()
        if group["flights"][0].as_py() == 1:
            probabilities = cube.select(
                sizes, probabilities, seeds, group["tolerance"][0].as_py()
            )
        else:
            probabilities = cube.run_flight_phase(
                sizes, probabilities, seeds, leave=_CARRYOVER_UNITS
            )
        return *group.drop_columns("probability").columns, probabilities

    decided_dfs = []
    is_decided = col("probability").isin(0.0, 1.0)
    while max_groups > 1:
        updated_units = materialize(
            map_groups(units, ["source_number", "flight"], sample_group, _UNIT_SCHEMA),
            "flights",
        )
        decided_dfs.append(updated_units.filter(is_decided))
        units = updated_units.filter(~is_decided).withColumns(
            {
                "flight": floor(col("flight") / fan_in),
                "flights": num_salts(col("flights"), fan_in),
            }
        )
        max_groups = math.ceil(max_groups / fan_in)
    return union_all(
        [
            *decided_dfs,
            map_groups(units, ["source_number", "flight"], sample_group, _UNIT_SCHEMA),
        ]
    )
