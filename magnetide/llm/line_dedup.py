"""Remove lines repeated across many documents, such as menus and licence notices.

Only 128-bit line hashes are shuffled. Their counts are stored in sharded flat arrays indexed by a minimal perfect
hash, about 12.4 bytes per line regardless of its length, and each document's lines are looked up in those arrays.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    pmod,
    struct,
    xxhash64,
)

from magnetide.functions.columns import quoted
from magnetide.llm.arrays import (
    distinct_row_indices,
    flatten,
    run_ids,
    concat_ranges,
    run_offsets,
)
from magnetide.llm.frames import (
    Columns,
    explode_salts,
    fingerprint,
    join_lookup,
    map_batches,
    map_cogroups,
    map_groups,
    num_salts,
)
from magnetide.llm.perfect_hash import PerfectHash
from magnetide.llm.words import text_bytes, text_portions
from magnetide.operators.rows import computed_once
from magnetide.session import arrow_schema, materialize

KEYS_PER_SHARD = 1 << 18
PROBES_PER_GROUP = 1 << 20
BROADCAST_BYTES = 64 << 20

_BYTES_PER_KEY = 13
_SHARD_SCHEMA = "shard bigint, level_bits array<bigint>, bits binary, fingerprints binary, counts binary"
_CLEANED_SCHEMA = "text binary, n_lines bigint, n_dropped bigint"


@dataclass(frozen=True)
class LineIndex:
    """Document frequencies for ``keys`` distinct lines, materialized as a table of ``shard_count`` shards."""

    shards: DataFrame
    shard_count: int
    keys: int


def remove_repeated_lines(
    docs: DataFrame,
    *,
    min_documents: int = 10,
    id_column: str = "doc_id",
    text: str = "text",
    keys_per_shard: int = KEYS_PER_SHARD,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Remove from each text the lines whose key occurs in at least ``min_documents`` rows.

    Texts are split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z lowercased;
    blank lines have no key and are always kept. Returns all rows and columns, with the text replaced and with
    ``n_lines`` (before removal) and ``n_dropped`` added, overwriting any existing columns with those names.

    A null or empty text counts as one blank line and is returned empty. Duplicate rows are counted separately, and
    a line repeated within a row counts once. IDs are only used to distribute work, and may be null or duplicated.

    An index of at most ``broadcast_bytes`` is broadcast, so the documents are never shuffled. A larger index
    stays partitioned and the line hashes are shuffled to its shards. Both strategies give the same result.
    """
    # Most lines occur once and can be left out of the index, since the fingerprint check detects missing keys.
    index = build_line_index(
        docs, text=text, min_count=min(2, min_documents), keys_per_shard=keys_per_shard
    )
    keyed_docs = docs.select(
        struct(*map(quoted, docs.columns)).alias("row"),
        fingerprint(id_column, text).alias("key"),
        text_bytes(text).alias("text"),
    )
    if index.keys * _BYTES_PER_KEY <= broadcast_bytes:
        cleaned = keyed_docs.select(
            "row", _probe_broadcast_index(index, min_documents).alias("cleaned")
        )
    else:
        joined = keyed_docs.join(
            _probe_partitioned_index(keyed_docs, index, min_documents), "key", "left"
        )
        cleaned = joined.select(
            "row",
            _drop_lines_by_number(coalesce("numbers", F.array())).alias("cleaned"),
        )
    columns = {name.lower(): col("row")[name].alias(name) for name in docs.columns}
    columns[text.lower()] = col("cleaned.text").cast("string").alias(text)
    columns.update(
        {name: col("cleaned")[name].alias(name) for name in ("n_lines", "n_dropped")}
    )
    return computed_once(cleaned, "cleaned").select(*columns.values())


def build_line_index(
    docs: DataFrame,
    *,
    text: str = "text",
    min_count: int = 1,
    keys_per_shard: int = KEYS_PER_SHARD,
) -> LineIndex:
    """Count the rows containing each distinct line, and index the lines found in at least ``min_count`` rows."""
    occurrences = map_batches(
        docs.select(text_bytes(text).alias("text")),
        _distinct_keys,
        "high bigint, low bigint",
    )
    counts = materialize(
        occurrences.groupBy("high", "low").count().filter(col("count") >= min_count),
        "line-counts",
    )
    key_count = counts.count()
    shard_count = max(1, math.ceil(key_count / keys_per_shard))
    shards = map_groups(
        counts.withColumn("shard", pmod("high", lit(shard_count))),
        ["shard"],
        _build_shard,
        _SHARD_SCHEMA,
    )
    return LineIndex(materialize(shards, "line-index"), shard_count, key_count)


class _Lines:
    """The lines of a batch of texts, indexed consecutively across the batch."""

    def __init__(self, texts: list[bytes]):
        self.of_text = [text.split(b"\n") for text in texts]
        self.counts = np.array([len(lines) for lines in self.of_text])

    def keys(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of the non-blank lines, and the high and low halves of their hashes."""
        keys = [line.strip().lower() for lines in self.of_text for line in lines]
        halves = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, filter(None, keys))), "<i8"
        )
        return np.flatnonzero(list(map(len, keys))), halves[::2], halves[1::2]

    def without(self, drop_indices: np.ndarray) -> Iterator[tuple[bytes, int, int]]:
        """Drop the given lines and yield each cleaned text with its original and dropped line counts."""
        keep_mask = np.ones(self.counts.sum(), bool)
        keep_mask[drop_indices] = False
        keep_flags = iter(keep_mask.tolist())
        for lines in self.of_text:
            remaining = list(compress(lines, keep_flags))
            yield b"\n".join(remaining), len(lines), len(lines) - len(remaining)


class _Shard:
    """One index shard, deserialized from its row for lookups."""

    def __init__(self, row: Mapping):
        self.perfect_hash = PerfectHash.from_bits(row["level_bits"], row["bits"])
        self.fingerprints = np.frombuffer(row["fingerprints"], "<i8")
        self.counts = np.frombuffer(row["counts"], "<u4")

    def documents_with(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return the document frequency of each key, or 0 if it is not indexed."""
        slots = self.perfect_hash.slots(high.view(np.uint64), low.view(np.uint64))
        return np.where(
            (slots >= 0) & (self.fingerprints[slots] == low), self.counts[slots], 0
        )


def _distinct_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for _, texts in text_portions(batch["text"]):
            lines = _Lines(texts)
            line_indices, high, low = lines.keys()
            distinct_indices = distinct_row_indices(
                run_ids(lines.counts)[line_indices], high, low
            )
            yield high[distinct_indices], low[distinct_indices]


def _build_shard(keys: pa.Table) -> Columns:
    high, low = (keys[half].to_numpy().view(np.uint64) for half in ("high", "low"))
    perfect_hash = PerfectHash.build(high, low)
    slot_order = np.argsort(perfect_hash.slots(high, low))
    counts = np.minimum(keys["count"].to_numpy(), np.iinfo(np.uint32).max).astype("<u4")
    arrays = perfect_hash.words, low[slot_order].astype("<u8"), counts[slot_order]
    return (
        keys["shard"][:1],
        [perfect_hash.level_bits],
        *([array.tobytes()] for array in arrays),
    )


def _probe_broadcast_index(index: LineIndex, min_documents: int) -> Column:
    sc = index.shards.sparkSession.sparkContext
    broadcast_shards = sc.broadcast(
        {row["shard"]: row for row in index.shards.toArrow().to_pylist()}
    )
    shard_count = index.shard_count
    cleaned_type = pa.struct(arrow_schema(_CLEANED_SCHEMA))

    @arrow_udf(_CLEANED_SCHEMA)
    def drop_repeated_lines(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shards = {
            shard_id: _Shard(row) for shard_id, row in broadcast_shards.value.items()
        }
        for _, texts in chain.from_iterable(map(text_portions, batches)):
            lines = _Lines(texts)
            line_indices, high, low = lines.keys()
            counts = np.zeros(len(line_indices), np.uint32)
            shard_ids = high % shard_count
            for shard_id, shard in shards.items():
                in_shard = shard_ids == shard_id
                counts[in_shard] = shard.documents_with(high[in_shard], low[in_shard])
            yield pa.array(
                lines.without(line_indices[counts >= min_documents]), cleaned_type
            )

    return drop_repeated_lines("text")


def _probe_partitioned_index(
    rows: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Return the line ``numbers`` to drop from each row. Hot shards are salted and replicated to handle skew."""

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice, texts in text_portions(batch["text"]):
                lines = _Lines(texts)
                line_indices, high, low = lines.keys()
                row_keys = batch["key"][row_slice].take(
                    run_ids(lines.counts)[line_indices]
                )
                yield row_keys, concat_ranges(0, lines.counts)[line_indices], high, low

    def probe_shard(lookups: pa.Table, shard: pa.Table) -> Columns:
        counts = _Shard(shard.to_pylist()[0]).documents_with(
            lookups["high"].to_numpy(), lookups["low"].to_numpy()
        )
        return lookups.select(["key", "number"]).filter(counts >= min_documents).columns

    line_schema = "key struct<high: bigint, low: bigint>, number bigint"
    probes = map_batches(
        rows.select("key", "text"),
        hash_lines,
        f"{line_schema}, high bigint, low bigint",
    )
    probes = materialize(
        probes.withColumn("shard", pmod("high", lit(index.shard_count))), "line-probes"
    )
    salt_counts = materialize(
        probes.groupBy("shard").agg(
            num_salts(count("*"), PROBES_PER_GROUP).alias("parts")
        ),
        "loads",
    )
    salted_probes = join_lookup(probes, salt_counts, "shard").withColumn(
        "part", pmod(xxhash64("key", "number"), "parts")
    )
    replicated_shards = index.shards.join(salt_counts, "shard").withColumn(
        "part", explode_salts("parts")
    )
    hits = map_cogroups(
        salted_probes, replicated_shards, ["shard", "part"], probe_shard, line_schema
    )
    return hits.groupBy("key").agg(collect_set("number").alias("numbers"))


def _drop_lines_by_number(line_numbers: Column) -> Column:
    cleaned_type = pa.struct(arrow_schema(_CLEANED_SCHEMA))

    @arrow_udf(_CLEANED_SCHEMA)
    def drop_numbered_lines(text_batch: pa.Array, lines_to_drop: pa.Array) -> pa.Array:
        cleaned = []
        for row_slice, texts in text_portions(text_batch):
            lines = _Lines(texts)
            local_indices, counts = flatten(lines_to_drop[row_slice])
            cleaned.extend(
                lines.without(
                    np.repeat(run_offsets(lines.counts), counts) + local_indices
                )
            )
        return pa.array(cleaned, cleaned_type)

    return drop_numbered_lines("text", line_numbers)
