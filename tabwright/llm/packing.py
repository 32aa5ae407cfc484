"""Bin-pack chunks into as few sequences as possible using an island-model grouping genetic algorithm.

Chunks are partitioned into shards of bounded size with the same length distribution. Each shard is evolved on
several islands, represented as rows in different tasks. Between epochs, a shuffle migrates each island's best
packings to the next island of the same shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    first,
    flatten,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    sequence,
    struct,
    when,
)

from tabwright.llm.batches import Columns, map_batches
from tabwright.llm.bin_evolution import Island
from tabwright.llm.rows import unpack_row, pack_row
from tabwright.operators.running_totals import running_totals
from tabwright.runtime import get_shuffle_partitions, stored

ISLAND_SCHEMA = "shard bigint, island int, lengths array<int>, population array<array<int>>, cost array<bigint>"


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. Each island breeds ``n_children`` per epoch, after which ``n_elites`` migrate."""

    shard_size: int = 4096
    n_islands: int = 3
    n_epochs: int = 3
    population_size: int = 6
    n_children: int = 40
    n_elites: int = 2
    seed: int = 0


def _shard_round_robin(items: DataFrame, shard_size: int) -> DataFrame:
    """Assign items to shards round-robin in length order. Return one row per ``shard`` with its ``items``."""
    ranked_df = running_totals(items, [], ["length", "row_no"], {"place": lit(1)})
    shard = col("place") % ceil(col("place_all") / shard_size)
    shard_items = array_sort(collect_list(struct("length", "row_no")))
    return ranked_df.groupBy(shard.alias("shard")).agg(shard_items.alias("items"))


def _run_epoch(
    islands: DataFrame, capacity: int, config: EvolutionConfig, epoch: int
) -> DataFrame:
    def evolve(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for shard, island_id, lengths, packings in zip(*batch.columns):
                key = shard.as_py(), island_id.as_py()
                island = Island(
                    lengths.values.to_numpy(),
                    capacity,
                    np.random.default_rng([config.seed, epoch, *key]),
                )
                parents = [
                    packing.values.to_numpy() for packing in packings
                ] or island.founders(config.population_size)
                population = island.evolve(
                    parents, config.population_size, config.n_children
                )
                yield [
                    [value]
                    for value in (
                        *key,
                        island.lengths,
                        population,
                        island.cost(population[0]),
                    )
                ]

    return map_batches(
        islands.select("shard", "island", "lengths", "population"),
        evolve,
        ISLAND_SCHEMA,
    )


def _repartition_islands(islands: DataFrame) -> DataFrame:
    """Repartition with an explicit count rather than by data size, since islands are small but CPU-intensive."""
    return islands.repartition(
        get_shuffle_partitions(islands.sparkSession), "shard", "island"
    )


def _migrate_elites(islands: DataFrame, config: EvolutionConfig) -> DataFrame:
    """Copy each island's elites into the next island's population, using a ring topology."""
    next_island = (col("island") + 1) % config.n_islands
    elites = F.slice("population", 1, config.n_elites)
    moves = array(
        struct("island", "population"),
        struct(next_island.alias("island"), elites.alias("population")),
    )
    merged_population = array_sort(flatten(collect_list("population")))
    return (
        _repartition_islands(islands.select("shard", "lengths", inline(moves)))
        .groupBy("shard", "island")
        .agg(first("lengths").alias("lengths"), merged_population.alias("population"))
    )


def _assign_sequences(
    items: DataFrame, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Assign each item a ``sequence_id`` (the ``row_no`` of the sequence's first item) and an ``offset`` within it."""
    shards = stored(_shard_round_robin(items, config.shard_size))
    island_ids = explode(sequence(lit(0), lit(config.n_islands - 1))).alias("island")
    empty_population = array().cast("array<array<int>>").alias("population")
    islands = _repartition_islands(
        shards.select(
            "shard", island_ids, col("items.length").alias("lengths"), empty_population
        )
    )
    for epoch in range(config.n_epochs):
        islands = _run_epoch(
            _migrate_elites(islands, config) if epoch else islands,
            capacity,
            config,
            epoch,
        )
    best_df = islands.groupBy("shard").agg(
        min_by(col("population")[0], struct("cost", "island")).alias("bin")
    )

    bin_window = Window.partitionBy("shard", "bin").orderBy(desc("length"), "row_no")
    sequence_id = first("row_no").over(bin_window)
    offset = F.sum("length").over(bin_window) - col("length")
    return (
        shards.join(best_df, "shard")
        .select("shard", inline(arrays_zip("items", "bin")))
        .select("shard", "bin", "items.*")
        .select("row_no", sequence_id.alias("sequence_id"), offset.alias("offset"))
    )


def pack(
    chunks: DataFrame, capacity: int, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (contiguous from 0) to a DataFrame with a ``length`` column.

    Chunks are never split, and no sequence exceeds ``capacity``; a longer chunk fails the job. A chunk with a null or
    zero length gets its own sequence. Every row is assigned, including duplicates and rows of equal length. The two
    output columns overwrite existing columns of the same name, and empty input produces an empty result.
    """
    length_error = raise_error(lit(f"A piece is longer than a sequence of {capacity}."))
    length = (
        when(col("length") > capacity, length_error)
        .otherwise(col("length"))
        .cast("int")
        .alias("length")
    )
    indexed_df = stored(
        chunks.select(
            monotonically_increasing_id().alias("row_no"), length, pack_row(chunks)
        )
    )
    items = indexed_df.select("row_no", "length").filter(
        col("length").between(1, capacity - 1)
    )
    assigned_df = indexed_df.join(
        _assign_sequences(items, capacity, config), "row_no", "left"
    )
    new_columns = {
        "sequence_id": coalesce("sequence_id", "row_no"),
        "offset": coalesce("offset", lit(0)),
    }
    return unpack_row(assigned_df, new_columns)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed token chunks into training sequences with ``ids``, ``doc_ids`` and ``offsets``.

    Chunks with null or duplicate ids are included. Other columns are ignored, and empty input produces no rows.
    """
    chunks = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    boundaries = col("pieces.doc_id").alias("doc_ids"), col("pieces.offset").alias(
        "offsets"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(chunks)
        .select("sequence_id", ids.alias("ids"), *boundaries)
    )
