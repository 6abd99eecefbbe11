"""Near-duplicate document detection, using an inverted index self-join on MinHash signature coordinates.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Index each representative by every (coordinate, value) pair of its signature. Filter out documents with too few
   shared posting lists to reach the match threshold, which eliminates most of a corpus.
3. Partition the candidates into small blocks, co-locating likely matches. Within each block, count collisions using
   prefix filtering and skip merging, and verify each match against the full shingle sets.
4. Where a prefix posting list still spans several components, its documents probe the list's other blocks: first
   only the block of its largest component, which merges a huge component in linear time, then every block that could
   still contain a match. Probes are prefiltered with a small bitmap, so text is only shuffled to blocks where a match
   is possible. This avoids full comparisons between template variants that share lists but are not near duplicates.

Candidate pairs are never materialized. Each task returns only the edges that merged two components.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    min_by,
    size,
    sort_array,
    struct,
    xxhash64,
)

from magnetide.llm import minhash
from magnetide.llm.arrays import to_list_array, flatten
from magnetide.llm.components import connected_components, replace_with_components
from magnetide.llm.frames import (
    Columns,
    broadcast_if_small,
    explode_salts,
    join_lookup,
    map_batches,
    map_cogroups,
    map_groups,
    salt_for_key,
    num_salts,
)
from magnetide.llm.words import text_bytes, text_portions
from magnetide.session import materialize

# Fixed per-document overhead added to a block's weight, measured in shingles.
_DOCUMENT_WEIGHT = 1024
# Number of blocks' worth of probe documents in one bitmap prefilter group.
_BLOCKS_PER_SCREENING = 16
_LINK_SCHEMA = "node bigint, component bigint"


@dataclass(frozen=True)
class MatchSettings:
    """Similarity threshold and search parameters for near-duplicate detection.

    Attributes:
        similarity: Minimum Jaccard similarity between the shingle sets of two near duplicates.
        width: Number of words per shingle.
        coordinates: MinHash signature length.
        miss_rate: False negative rate for a pair exactly at ``similarity``. It drops quickly for more similar pairs.
        block_weight: Approximate number of shingles per block. Affects performance but not the result.
    """

    similarity: float = 0.8
    width: int = 5
    coordinates: int = 64
    miss_rate: float = 1e-6
    block_weight: int = 1 << 18

    def __post_init__(self):
        if not 0 < self.similarity <= 1:
            raise ValueError("The similarity must be above 0 and at most 1.")

    @property
    def threshold(self) -> int:
        """Minimum number of matching signature coordinates for two documents to be compared."""
        return minhash.match_threshold(
            self.coordinates, self.similarity, self.miss_rate
        )


def near_duplicate_groups(
    docs: DataFrame,
    settings: MatchSettings = MatchSettings(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per id with ``n_shingles``, ``component_id`` (the component's minimum id), ``kept`` and ``n_rows``.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than the shingle width yields one shingle.
    Null, empty or blank text yields none and never matches. Rows with a null id are dropped. The ``n_rows`` rows that
    share an id count as one document, using the text with the smallest hash. Other columns are ignored.
    """
    texts = docs.select(
        col(id_column).cast("long").alias("id"), text_bytes(text).alias("text")
    ).dropna(subset="id")
    texts = texts.withColumn("text_hash", xxhash64("text"))
    sketches = materialize(_sketches(texts, settings), "sketches")
    by_digest = sketches.filter("n_shingles > 0").groupBy("high", "low")
    originals = materialize(
        by_digest.agg(F.min("id").alias("original"), count("*").alias("copies")),
        "originals",
    )

    distinct_sketches = sketches.join(
        originals.select(col("original").alias("id")), "id"
    )
    candidates = materialize(
        _find_candidates(distinct_sketches, settings.threshold), "candidates"
    )
    members = materialize(
        _assign_blocks(candidates, sketches, texts, settings.block_weight), "blocks"
    )
    components = _link_members(members, settings)

    # Singleton components need no entry in the digest-to-component lookup.
    lookup = originals.join(
        components.toDF("original", "component"), "original", "left"
    )
    lookup = lookup.filter("copies > 1 OR component != original")
    lookup = materialize(
        lookup.selectExpr("high", "low", "coalesce(component, original) AS component"),
        "classes",
    )
    joined = join_lookup(
        sketches.select("id", "n_shingles", "n_rows", "high", "low"),
        lookup,
        "high",
        "low",
        how="left",
    )
    return joined.withColumn("component_id", coalesce("component", "id")).select(
        col("id").alias(id_column),
        "n_shingles",
        "component_id",
        expr("id = component_id AS kept"),
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: MatchSettings = MatchSettings(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one unmodified row per ``near_duplicate_groups`` group. All rows with a null id are retained."""
    groups = near_duplicate_groups(docs, settings, id_column=id_column, text=text)
    duplicates = materialize(
        groups.filter("NOT kept OR n_rows > 1").select(id_column, "kept"), "duplicates"
    )
    unaffected = docs.join(
        broadcast_if_small(duplicates.select(id_column)), id_column, "left_anti"
    )
    repeated = docs.join(
        broadcast_if_small(duplicates.filter("kept").select(id_column)),
        id_column,
        "left_semi",
    )
    deduped = repeated.groupBy(id_column).agg(
        min_by(struct("*"), xxhash64(text_bytes(text))).alias("_row")
    )
    return unaffected.unionByName(deduped.select("_row.*")).to(docs.schema)


def _sketches(texts: DataFrame, settings: MatchSettings) -> DataFrame:
    """Return one row per id with the size, 128-bit digest and MinHash signature of its shingle set."""

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for rows, chunk in text_portions(batch["text"]):
                sets = minhash.build_shingle_sets(chunk, settings.width)
                values = minhash.compute_signatures(sets, settings.coordinates).ravel()
                signatures = to_list_array(
                    values, (sets.sizes > 0) * settings.coordinates
                )
                yield batch["id"][rows], batch["text_hash"][
                    rows
                ], sets.sizes, *minhash.compute_digests(sets), signatures

    schema = "id bigint, text_hash bigint, n_shingles bigint, high bigint, low bigint, signature array<bigint>"
    sketches = map_batches(texts, compute_sketches, schema)
    canonical = min_by(struct(*sketches.columns[1:]), "text_hash").alias("chosen")
    return (
        sketches.groupBy("id")
        .agg(canonical, count("*").alias("n_rows"))
        .select("id", "chosen.*", "n_rows")
    )


def _find_candidates(sketches: DataFrame, threshold: int) -> DataFrame:
    """Return documents in at least ``threshold`` shared posting lists, with those ``postings`` sorted shortest first.

    ``home`` is the blocking key: the median of the lists' minimum ids, which near duplicates almost always share.
    """
    postings = sketches.select("id", explode("signature").alias("list"))
    lists = (
        postings.groupBy("list")
        .agg(count("*").alias("length"), F.min("id").alias("head"))
        .filter("length > 1")
    )
    shared = join_lookup(postings, materialize(lists, "lists"), "list")
    per_doc = shared.groupBy("id").agg(
        sort_array(collect_list(struct("length", "list", "head"))).alias("shared")
    )
    return per_doc.filter(size("shared") >= threshold).select(
        "id",
        col("shared.list").alias("postings"),
        get(sort_array("shared.head"), (size("shared") / 2).cast("int")).alias("home"),
    )


def _assign_blocks(
    candidates: DataFrame, sketches: DataFrame, texts: DataFrame, block_weight: int
) -> DataFrame:
    """Attach each candidate's text and assign a ``block`` by ``home``, salting keys that exceed ``block_weight``."""
    weights = sketches.select(
        "id", "text_hash", (col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight")
    )
    weighted = candidates.join(weights, "id")
    splits = materialize(
        weighted.groupBy("home").agg(
            num_salts(F.sum("weight"), block_weight).alias("parts")
        ),
        "homes",
    )
    assigned = join_lookup(weighted, splits, "home").withColumn(
        "block", xxhash64("home", salt_for_key("id", "parts"))
    )
    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("id")), "id", "left_semi"
    )
    deduped_texts = candidate_texts.groupBy("id").agg(
        min_by("text", "text_hash").alias("text")
    )
    return assigned.join(deduped_texts, "id").select(
        "id", "block", "weight", "postings", "text"
    )


def _link_members(members: DataFrame, settings: MatchSettings) -> DataFrame:
    """Match documents within and across blocks, and return the ``id`` and ``component`` of each."""
    threshold = settings.threshold

    def find_edges(build: pa.Table, probe: pa.Table | None = None) -> Columns:
        columns = ["component", "postings", "text"]
        block = pa.concat_tables(
            [side.select(columns) for side in (build, probe) if side],
            promote_options="default",
        )
        components, old_labels = np.unique(
            block["component"].to_numpy(), return_inverse=True
        )
        posting_lists = minhash.PostingLists(
            minhash.HashedSets(*flatten(block["postings"])), len(build)
        )
        sets = minhash.FullSets(
            minhash.build_shingle_sets(block["text"].to_pylist(), settings.width)
        )
        new_labels = minhash.join_block(
            posting_lists, sets, old_labels, len(build), threshold, settings.similarity
        )
        return (
            components[old_labels[old_labels != new_labels]],
            components[new_labels[old_labels != new_labels]],
        )

    singletons = members.withColumn("component", col("id"))
    component_map = materialize(
        map_groups(singletons, ["block"], find_edges, _LINK_SCHEMA), "links"
    )
    prefix = F.slice("postings", 1, size("postings") - threshold + 1).alias("prefix")
    state = singletons.select("id", "block", "weight", prefix, "component")
    for hubs_only in (True, False):
        state = materialize(
            replace_with_components(state, "component", component_map), "groups"
        )
        unresolved = materialize(_find_unresolved_lists(state), "open-lists")
        if unresolved.isEmpty():
            return state.select("id", "component")
        if hubs_only:
            # Resolved lists stay resolved, so these blocks include all those needed in the second pass.
            unresolved_members = members.join(
                unresolved.select("block").distinct(), "block", "left_semi"
            )
            bitmaps = materialize(
                _build_bitmaps(unresolved_members, settings.width), "bitmaps"
            )
        planned_probes = materialize(
            _plan_probes(state, unresolved, hubs_only), "planned-visits"
        )
        probes = materialize(
            _prune_probes(planned_probes, state, bitmaps, settings), "visits"
        )
        build, probe = _build_probe_groups(
            state,
            probes,
            members.select("id", "postings", "text"),
            settings.block_weight,
        )
        edges = materialize(
            map_cogroups(build, probe, ["block", "party"], find_edges, _LINK_SCHEMA),
            "links",
        )
        component_map = connected_components(edges)
    return replace_with_components(
        state.select("id", "component"), "component", component_map
    )


def _build_probe_groups(
    state: DataFrame, probes: DataFrame, payload: DataFrame, weight: int
) -> tuple[DataFrame, DataFrame]:
    """Return the build and probe sides of a salted cogroup, each joined to ``payload``.

    Each salt (``party``) gets all of a block's documents, plus probes totalling about ``weight``.
    """
    splits = materialize(
        probes.groupBy("block").agg(
            num_salts(F.sum("weight"), weight).alias("parties")
        ),
        "parties",
    )
    build, probe = (
        side.join(splits, "block").join(payload, "id")
        for side in (state.drop("prefix"), probes)
    )
    return build.withColumn("party", explode_salts("parties")), probe.withColumn(
        "party", salt_for_key("id", "parties")
    )


def _build_bitmaps(members: DataFrame, width: int) -> DataFrame:
    """Return the size and parity ``bitmap`` of each document's shingle set."""

    def compute_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for rows, chunk in text_portions(batch["text"]):
                sets = minhash.build_shingle_sets(chunk, width)
                yield batch["id"][rows], sets.sizes, to_list_array(
                    *minhash.build_parity_bitmaps(sets)
                )

    return map_batches(
        members.select("id", "text"),
        compute_bitmaps,
        "id bigint, n_shingles bigint, bitmap array<bigint>",
    )


def _prune_probes(
    probes: DataFrame, state: DataFrame, bitmaps: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Keep the probes that may match a document of another component in the target block, with no false negatives."""

    def filter_by_bitmap(build: pa.Table, probe: pa.Table) -> Columns:
        left, right = (
            (minhash.HashedSets(*flatten(s["bitmap"])), s["n_shingles"].to_numpy())
            for s in (build, probe)
        )
        cross_component = (
            build["component"].to_numpy()[:, None] != probe["component"].to_numpy()
        )
        may_match = cross_component & (
            minhash.jaccard_upper_bounds(*left, *right) >= settings.similarity
        )
        return (
            probe.select(["id", "component", "weight", "block"])
            .filter(may_match.any(axis=0))
            .columns
        )

    sides = _build_probe_groups(
        state, probes, bitmaps, _BLOCKS_PER_SCREENING * settings.block_weight
    )
    schema = "id bigint, component bigint, weight bigint, block bigint"
    return map_cogroups(*sides, ["block", "party"], filter_by_bitmap, schema)


def _find_unresolved_lists(state: DataFrame) -> DataFrame:
    """Return one row per (list, block) for prefix posting lists that span multiple blocks and components.

    A list's ``leader`` is the component with the most members in a single block, and ``hub`` is that block.
    """
    counts = state.select(
        "block", "component", explode("prefix").alias("list")
    ).groupBy("list", "block", "component")
    counts = materialize(counts.count(), "cells")

    def has_multiple(column: str) -> Column:
        return F.min(column) != F.max(column)

    largest = F.max(struct("count", "component", "block")).alias("largest")
    lists = (
        counts.groupBy("list")
        .agg(largest, (has_multiple("block") & has_multiple("component")).alias("open"))
        .filter("open")
    )
    lists = materialize(
        lists.selectExpr("list", "largest.component AS leader", "largest.block AS hub"),
        "hubs",
    )
    return (
        join_lookup(counts, lists, "list")
        .groupBy("list", "block", "leader", "hub")
        .agg(
            expr("bool_or(component = leader) AS has_leader"),
            expr("bool_or(component != leader) AS has_others"),
        )
    )


def _plan_probes(state: DataFrame, unresolved: DataFrame, hubs_only: bool) -> DataFrame:
    """Pair each document with every other ``block`` it must be compared against.

    Documents in a list's leader component never probe for that list. With ``hubs_only``, the rest probe only its hub.
    Otherwise they probe every block that contains the leader or has a lower id, which covers each pair of documents
    from different components once.
    """
    sources = unresolved.filter("has_others")
    if hubs_only:
        routes = sources.withColumnRenamed("hub", "target")
    else:
        targets = unresolved.selectExpr(
            "list", "block AS target", "has_leader AS leads"
        )
        routes = sources.join(targets, "list").filter("leads OR target < block")
    routes = routes.filter("target != block").groupBy("block", "target")
    routes = routes.agg(collect_list(struct("list", "leader")).alias("shared"))
    needs_probe = "exists(shared, via -> via.leader != component AND array_contains(prefix, via.list))"
    return (
        state.join(routes, "block")
        .filter(needs_probe)
        .selectExpr("id", "component", "weight", "target AS block")
    )
