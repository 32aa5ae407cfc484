"""An exact Jaccard self-join on word shingles, using grouped prefix filtering (Bouros et al. 2012).

1. Shingles are sorted by ascending frequency. Two sets can be similar only if their prefixes (their first few
   shingles) overlap.
2. Documents with the same prefix and size are collapsed into a *group*, and the join runs on groups.
3. Candidate pairs of groups are filtered by set size and prefix overlap.
4. The remaining pairs are expanded into their members and verified by comparing the full sets.

Many near duplicates would make step 3 quadratic, so similarly sized groups that share a frequent shingle are first
merged into a *cluster* (the ``crowd`` column), which is filtered as a unit. A *cohort* is a cluster or a single group.
Members are compared in *tiles* of two bounded blocks, and a tile emits one row per member instead of one per link.

Templated pages also share frequent shingles, without being similar. A group is flagged ``is_aloof`` if so many of its
rarest shingles are unique to it that no set of its size could link with it. Two flagged groups never link, so they
form clusters that need no internal comparisons.

Deduplication needs only the connected components, so links between already connected members are redundant. In that
mode, large cohorts are first *probed* with about one tile per block. The largest component found in a cohort is its
*core*, and a second pass compares everything except cores that belong to the same component.
When links are counted, ``link_bounds`` first resolves those in large cohorts that need no direct comparison.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log,
    monotonically_increasing_id,
    nvl,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tabwright.llm.batches import Columns, map_texts, sanitized_text
from tabwright.llm.components import connected_components
from tabwright.llm.link_bounds import compute_link_bounds
from tabwright.llm.rows import content_key, resample_rows
from tabwright.llm.shingles import shingle_frequencies, shingle_sets
from tabwright.runtime import materialize_lookup_table, get_shuffle_partitions, stored

# Prefixes are extended so that linked sets share this many prefix shingles, which rarely happens by chance.
MIN_SHARED_SHINGLES = 3
MIN_COHORT_SIZE = 8
SIZE_CLASS_RATIO = 1.1
BLOCK_SHINGLES = 1 << 18
COLUMN_BATCH_SIZE = 4096
# A second pass rescans the corpus, which is only worthwhile if it saves many tiles.
MIN_PROBED_BLOCKS = 16
SIDES = ("left", "right")


def _compute_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute intersection sizes between different sets, using matrix products over their shared shingles."""
    set_idx = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    equals_previous = np.diff(shingles[order]) == 0
    is_shared = np.append(equals_previous, False) | np.append(False, equals_previous)
    set_idx = set_idx[order][is_shared]
    columns = np.cumsum(np.append(True, ~equals_previous)[is_shared])
    splits = np.flatnonzero(np.diff(columns // COLUMN_BATCH_SIZE)) + 1
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    for batch_rows, batch_columns in zip(
        np.split(set_idx, splits), np.split(columns % COLUMN_BATCH_SIZE, splits)
    ):
        incidence = np.zeros((len(sets), batch_columns.max(initial=0) + 1), np.float32)
        incidence[batch_rows, batch_columns] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """For each row of an adjacency matrix, return the smallest row index in its connected component."""
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1), labels
    ):
        labels = min_labels[min_labels]
    return labels


def _block_indices(n_blocks: str) -> Column:
    return sequence(lit(0), col(n_blocks) - 1)


def _tiles(pairs: DataFrame, is_probed: Column) -> DataFrame:
    """Expand ``pairs`` into tiles of one or two blocks, one row per block. Probe tiles pair blocks as a binary tree."""

    def build_block_struct(side: str) -> Column:
        fields = {"cohort": side, "n_blocks": f"n_{side}", "block": f"{side}_block"}
        return struct(*[col(source).alias(name) for name, source in fields.items()])

    children = expr(
        "filter(array(2 * left_block + 1, 2 * left_block + 2), child -> child < n_right)"
    )
    tiles = (
        pairs.withColumn("left_block", explode(_block_indices("n_left")))
        .repartition("left", "right", "left_block")
        .withColumn(
            "right_block",
            explode(when(is_probed, children).otherwise(_block_indices("n_right"))),
        )
        .filter("left != right or left_block <= right_block")
        .withColumn("tile", monotonically_increasing_id())
    )
    blocks = array_distinct(array(*map(build_block_struct, SIDES)))
    sides = tiles.select(
        "tile",
        (size(blocks) == 1).alias("alone"),
        posexplode(blocks).alias("side", "of"),
    )
    return stored(sides.select("tile", "alone", "side", "of.*"))


def _split_at_cores(
    probed: DataFrame, sets: DataFrame, roots: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split each probed cohort into its core and the remainder. Return the unresolved pairs and their sets."""
    cohorts = materialize_lookup_table(
        probed.select(explode(array(*SIDES)).alias("cohort")).distinct()
    )
    sets = stored(
        sets.join(cohorts, "cohort")
        .join(roots, "node", "left")
        .withColumn("root", nvl("root", "node"))
    )
    core_root = F.max(struct("count", "root"))["root"].alias("core")
    cores = materialize_lookup_table(
        sets.groupBy("cohort", "root").count().groupBy("cohort").agg(core_root)
    )
    for side in SIDES:
        probed = probed.join(cores.toDF(side, f"{side}_core"), side)
        probed = probed.withColumn(f"{side}_is_core", explode(lit([False, True])))
    unresolved = (
        probed.filter("not (left_is_core and right_is_core and left_core = right_core)")
        .filter("left != right or left_is_core <= right_is_core")
        .select([xxhash64(side, f"{side}_is_core").alias(side) for side in SIDES])
    )
    return unresolved, sets.join(cores, "cohort").withColumn(
        "cohort", expr("xxhash64(cohort, root = core)")
    )


def _assign_blocks(sets: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Hash-partition the sets of each requested ``cohort`` into its ``n_blocks`` blocks."""
    block = pmod(xxhash64("node"), col("n_blocks")).cast("int")
    return sets.join(
        materialize_lookup_table(cohorts.select("cohort", "n_blocks").distinct()),
        "cohort",
    ).withColumn("block", block)


def _salted_join_to_tiles(tiles: DataFrame, members: DataFrame) -> DataFrame:
    """Join members to tiles on a salted key, so no single task copies a small block to every tile of a huge cohort."""
    join_keys = ["cohort", "block", "lane"]
    tiles = tiles.withColumn(
        "lane", pmod(xxhash64("tile"), lit(get_shuffle_partitions(tiles.sparkSession)))
    )
    salted_members = (
        tiles.select(join_keys)
        .distinct()
        .join(members, ["cohort", "block"])
        .repartition(*join_keys)
    )
    return tiles.join(salted_members, join_keys)


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    The input needs ``doc_id`` and ``text``; other columns are ignored. A null or blank text has an empty set and links
    with nothing. Duplicate rows are treated like any other copies, rows that share an id are distinguished by their
    text, null ids sort last, and an empty input gives an empty result.

    ``n_counters`` is the size of the broadcast frequency table used to order shingles, and ``block_size`` is the target
    number of sets on one side of a tile. Neither affects the result.
    """

    width: int = 5
    threshold: float = 0.8
    n_counters: int = 1 << 22
    block_size: int = 256

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.width < 1:
            raise ValueError(
                "The threshold must be in (0, 1], and a shingle needs a word."
            )

    @property
    def _ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that rounding cannot drop a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def _sign(self, texts: DataFrame) -> DataFrame:
        """Compute each row's set size, set digest, prefix and number of leading shingles known not to be hot keys."""
        frequencies = shingle_frequencies(texts, self.width, self.n_counters)
        hot_threshold = 1000 + 4 * frequencies.mean()
        frequencies_bc = texts.sparkSession.sparkContext.broadcast(frequencies)

        def compute_signature(shingles: np.ndarray) -> tuple:
            counts = frequencies_bc.value[shingles % self.n_counters]
            prefix_length = (
                len(shingles)
                - math.ceil(len(shingles) * Fraction(*self._ratio))
                + MIN_SHARED_SHINGLES
            )
            rarest = np.argsort(counts, kind="stable")[:prefix_length]
            return (
                len(shingles),
                xxhash.xxh3_128_digest(shingles),
                shingles[rarest],
                (counts[rarest] < hot_threshold).sum(),
            )

        def compute_batch_signatures(batch: pa.StringArray) -> Columns:
            return list(zip(*map(compute_signature, shingle_sets(batch, self.width))))

        signatures = map_texts(
            texts,
            compute_batch_signatures,
            "size bigint, set_id binary, prefix array<bigint>, n_cold int",
        )
        ids = {
            "row_no": monotonically_increasing_id(),
            "group_id": xxhash64("size", "prefix"),
        }
        return stored(signatures.withColumns(ids))

    @staticmethod
    def _shared_postings(signed: DataFrame) -> DataFrame:
        """Collapse rows into groups and emit a posting per prefix shingle, dropping shingles unique to one group.

        To avoid skew, only shingles with a low frequency counter are checked for uniqueness; hot ones are all kept.
        ``n_before`` counts the set's rarer shingles. It is 0 for a group with several sets, which share those too.
        """
        is_one_set = (F.min(xxhash64("set_id")) == F.max(xxhash64("set_id"))).alias(
            "is_one_set"
        )
        groups = signed.groupBy("group_id", "size", "prefix", "n_cold").agg(is_one_set)
        postings = groups.select("*", posexplode("prefix").alias("place", "shingle"))
        columns = "shingle", "group_id", "size", "if(is_one_set, place, 0) as n_before"
        cold, hot = (
            postings.filter(cond).selectExpr(*columns)
            for cond in ("place < n_cold", "place >= n_cold")
        )
        n_groups = count("*").over(Window.partitionBy("shingle"))
        return stored(
            cold.withColumn("n", n_groups).filter("n > 1").drop("n").unionByName(hot)
        )

    def _crowds(self, postings: DataFrame) -> DataFrame:
        """Return each clustered group's ``crowd`` id, derived from its most frequent shingle, and the cluster's size range.

        The rarest shingle that linked sets share is in both prefixes, so neither shares any before its first posting.
        If both are left with too few shingles to match a set of their own size, they cannot match each other either.
        """
        (num, denom), size_class = self._ratio, floor(log(SIZE_CLASS_RATIO, "size"))
        candidates = postings.select(
            "group_id",
            "size",
            "n_before",
            xxhash64("shingle", size_class).alias("crowd"),
        )
        frequent = materialize_lookup_table(
            candidates.groupBy("crowd").count().filter(col("count") >= MIN_COHORT_SIZE)
        )
        most_frequent = F.max(struct("count", "crowd")).alias("busiest")
        is_aloof = expr(
            f"{num + denom} * (size - min(n_before)) < {2 * num} * size"
        ).alias("is_aloof")
        assignments = (
            candidates.join(frequent, "crowd", "left")
            .groupBy("group_id", "size")
            .agg(most_frequent, is_aloof)
        )
        cluster_id = xxhash64("busiest.crowd", "is_aloof").alias("crowd")
        assignments = stored(
            assignments.filter("busiest.count is not null").select(
                "group_id", "size", "is_aloof", cluster_id
            )
        )
        size_ranges = assignments.groupBy("crowd").agg(
            F.min("size").alias("least"), F.max("size").alias("most")
        )
        return materialize_lookup_table(
            assignments.join(materialize_lookup_table(size_ranges), "crowd").drop(
                "size"
            )
        )

    def _cohort_pairs(self, postings: DataFrame, clusters: DataFrame) -> DataFrame:
        """Return the candidate pairs of distinct cohorts that may contain a link.

        Beyond their prefix overlap, two sets can share only the suffix of the set whose prefix ends first. The
        prefix overlap must therefore be at least the overlap required for a link, minus the longer suffix.
        """
        num, denom = self._ratio
        cohorts = postings.join(clusters, "group_id", "left").selectExpr(
            "shingle",
            "nvl(crowd, group_id) as cohort",
            "nvl(least, size) as least",
            "nvl(most, size) as most",
            "nvl(is_aloof, false) as is_aloof",
        )
        cohorts = stored(cohorts.distinct())
        size_filter = f"{num} * a.least <= {denom} * b.most and {num} * b.least <= {denom} * a.most"
        required_overlap = (
            f"({num} * (a.least + b.least) + {num + denom - 1}) div {num + denom}"
        )
        max_suffix = f"greatest(({num} * greatest(a.most, b.most) + {denom - 1}) div {denom} - {MIN_SHARED_SHINGLES}, 0)"
        min_shared = f"least({num} * greatest(a.least, b.least) div {denom}, {MIN_SHARED_SHINGLES})"
        min_prefix_overlap = (
            f"greatest({required_overlap} - {max_suffix}, {min_shared}) as needed"
        )
        return (
            cohorts.alias("a")
            .join(
                cohorts.alias("b"),
                expr(
                    f"a.shingle = b.shingle and a.cohort < b.cohort and {size_filter}"
                ),
            )
            .filter("not (a.is_aloof and b.is_aloof)")
            .selectExpr("a.cohort as left", "b.cohort as right", min_prefix_overlap)
            .groupBy("left", "right", "needed")
            .count()
            .filter("count >= needed")
            .select("left", "right")
        )

    def _in_blocks(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Add each side's block count to the cohort pairs."""
        n_blocks = ceil(
            greatest(count("*") / self.block_size, F.sum("size") / BLOCK_SHINGLES)
        ).cast("int")
        cohorts = stored(sets.groupBy("cohort").agg(n_blocks.alias("n_blocks")))
        for side in SIDES:
            pairs = pairs.join(cohorts.toDF(side, f"n_{side}"), side)
        return stored(pairs)

    def _members(
        self, texts: DataFrame, sets: DataFrame, cohorts: DataFrame
    ) -> DataFrame:
        """Recompute the full shingle sets from their texts, for the requested cohorts only."""
        assignments = _assign_blocks(sets, cohorts).select(
            "key", "node", "n_rows", "cohort", "block"
        )
        member_texts = texts.join(materialize_lookup_table(assignments), "key").drop(
            "key"
        )

        def serialize_shingles(batch: pa.StringArray) -> Columns:
            return [
                [shingles.tobytes() for shingles in shingle_sets(batch, self.width)]
            ]

        return map_texts(
            member_texts.dropDuplicates(["node"]), serialize_shingles, "shingles binary"
        )

    def _verify(self, tile: pa.Table) -> pa.Table:
        """Return each linked member's number of linked rows and its component root, both within the tile."""
        num, denom = self._ratio
        tile = tile.sort_by("node")
        nodes, n_rows, sides = (
            tile[name].to_numpy() for name in ("node", "n_rows", "side")
        )
        sets = [
            np.frombuffer(shingles, np.int64)
            for shingles in tile["shingles"].to_pylist()
        ]
        sizes = np.array(list(map(len, sets)))
        overlaps = _compute_intersection_sizes(sets)
        labels = nodes if tile["alone"][0].as_py() else sides
        adjacency = (denom * overlaps >= num * (sizes + sizes[:, None] - overlaps)) & (
            labels != labels[:, None]
        )
        columns = {
            "node": nodes,
            "anchor": nodes[_find_component_roots(adjacency)],
            "n_links": adjacency @ n_rows,
        }
        return pa.table(
            {name: values[adjacency.any(axis=1)] for name, values in columns.items()}
        )

    def _links(self, tile_members: DataFrame) -> DataFrame:
        tiles = tile_members.select(
            "tile", "alone", "side", "node", "n_rows", "shingles"
        ).groupBy("tile")
        return stored(
            tiles.applyInArrow(
                lambda tile: self._verify(tile),
                "node bigint, anchor bigint, n_links bigint",
            )
        )

    def _settled(
        self, texts: DataFrame, probed: DataFrame, sets: DataFrame, roots: DataFrame
    ) -> DataFrame:
        """Run the second pass to find all links between the probe's components, and return the updated roots."""
        pairs, sets = _split_at_cores(probed, sets, roots)
        tiles = _tiles(self._in_blocks(pairs, sets), is_probed=lit(False))
        if tiles.isEmpty():
            return roots
        links = self._links(
            _salted_join_to_tiles(tiles, self._members(texts, sets, tiles))
        )
        return connected_components(
            links.select("node", "anchor").union(roots).toDF(*SIDES)
        )

    def _counted(
        self, texts: DataFrame, large_pairs: DataFrame, sets: DataFrame
    ) -> DataFrame:
        """Count all links for pairs of large cohorts, comparing only members that the centre-based bounds leave unresolved."""
        cohorts = (
            large_pairs.select("left", "n_left")
            .union(large_pairs.select("right", "n_right"))
            .toDF("cohort", "n_blocks")
        )
        bounds = compute_link_bounds(
            large_pairs, stored(self._members(texts, sets, cohorts)), *self._ratio
        )
        tiles = _tiles(
            self._in_blocks(bounds.in_doubt, bounds.members), is_probed=lit(False)
        )
        if tiles.isEmpty():
            return bounds.links
        return bounds.links.unionByName(
            self._links(
                _salted_join_to_tiles(tiles, _assign_blocks(bounds.members, tiles))
            )
        )

    def _classified(self, docs: DataFrame, count_links: bool) -> DataFrame:
        """Return each row's ``key``, ``size`` and ``n_links``, and the ``first`` key of its component.

        Components are always exact. Without ``count_links``, ``n_links`` is only a lower bound.
        """
        texts = docs.select(content_key("text"), sanitized_text())
        signatures = self._sign(texts)
        postings = self._shared_postings(signatures)
        clusters = self._crowds(postings)

        first_key = F.min(struct(isnull("key.doc_id"), "key"))["key"]
        sets = stored(
            signatures.filter("size > 0")
            .groupBy("set_id", "group_id", "size")
            .agg(
                F.min("row_no").alias("node"),
                count("*").alias("n_rows"),
                first_key.alias("key"),
            )
            .join(clusters, "group_id", "left")
            .select(
                "set_id",
                "node",
                "key",
                "size",
                "n_rows",
                "is_aloof",
                nvl("crowd", "group_id").alias("cohort"),
            )
        )
        cohort_sizes = sets.filter("is_aloof is not true").groupBy("cohort").count()
        self_pairs = cohort_sizes.filter("count > 1").select("cohort", "cohort")
        pairs = self._in_blocks(
            self._cohort_pairs(postings, clusters).union(self_pairs), sets
        )
        is_large = least("n_left", "n_right") >= MIN_PROBED_BLOCKS
        large_pairs = pairs.filter(is_large)
        tiles = _tiles(
            pairs.filter(~is_large) if count_links else pairs, is_probed=is_large
        )
        links = self._links(
            tiles.join(self._members(texts, sets, tiles), ["cohort", "block"])
        )
        if count_links and not large_pairs.isEmpty():
            links = links.unionByName(self._counted(texts, large_pairs, sets))

        roots = connected_components(links.select("node", "anchor").toDF(*SIDES))
        link_counts = links.select("node", "n_links")
        if not count_links and not large_pairs.isEmpty():
            roots = self._settled(texts, large_pairs, sets, roots)
            link_counts = link_counts.union(
                roots.select(explode(array("node", "root")), lit(0))
            )
        linked_sets = stored(
            sets.join(
                link_counts.groupBy("node").agg(F.sum("n_links").alias("n_links")),
                "node",
                "left",
            )
            .filter("n_links is not null or n_rows > 1")
            .join(roots, "node", "left")
            .selectExpr(
                "set_id",
                "key",
                "nvl(root, node) as root",
                "nvl(n_links, 0) + n_rows - 1 as n_links",
            )
        )
        first_keys = materialize_lookup_table(
            linked_sets.groupBy("root").agg(first_key.alias("first"))
        )
        set_components = materialize_lookup_table(
            linked_sets.join(first_keys, "root").select("set_id", "first", "n_links")
        )
        rows = signatures.join(set_components, "set_id", "left")
        return rows.selectExpr(
            "key", "size", "nvl(first, key) as first", "nvl(n_links, 0) as n_links"
        )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``n_links`` per row."""
        columns = (
            "key.doc_id",
            "size as n_shingles",
            "first.doc_id as component_id",
            "n_links",
        )
        return self._classified(docs, count_links=True).selectExpr(*columns)

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each connected component, preserving all columns."""
        n_copies = F.max((col("key") == col("first")).cast("bigint"))
        rows = self._classified(docs, count_links=False)
        copy_counts = rows.groupBy("key").agg(
            count("*").alias("n_rows"), n_copies.alias("n_copies")
        )
        return resample_rows(docs, content_key("text"), copy_counts)
