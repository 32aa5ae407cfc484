"""Mix data sources according to target weights using a low-discrepancy schedule.

Each source's documents are shuffled once per epoch, concatenated and split into fixed-size blocks. The mix is
a sequence of slots holding one block each. Van der Corput points, mapped through the cumulative weights, assign a
source to each slot, so every contiguous range of the mix stays close to the target proportions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    xxhash64,
)

from tabwright.llm.batches import Columns, map_batches, word_count
from tabwright.llm.rows import content_key, unpack_row, pack_row, resample_rows
from tabwright.operators.running_totals import running_totals
from tabwright.runtime import collect_bounded, create_local_df, salted_join, stored

MAX_SOURCES = 200_000
POINTS_PER_TASK = 1 << 22

Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]
"""A source-to-weight mapping, or a function from source names (in code-point order, null last) to their weights."""


def allocate_budget(
    budget: float, weights: Sequence[float], limits: Sequence[float]
) -> list[float]:
    """Allocate a budget by weight, capping each allocation at its limit and redistributing the excess."""
    allocations = [0.0] * len(weights)
    entries = [
        (Fraction(limit), Fraction(weight), i)
        for i, (limit, weight) in enumerate(zip(limits, weights))
    ]
    entries = sorted(
        (entry for entry in entries if entry[1] > 0),
        key=lambda entry: entry[0] / entry[1],
    )
    budget_left = Fraction(budget)
    weight_left = sum(weight for _, weight, _ in entries)
    for limit, weight, i in entries:
        amount = min(limit, budget_left * weight / weight_left)
        allocations[i], budget_left, weight_left = (
            float(amount),
            budget_left - amount,
            weight_left - weight,
        )
    return allocations


def _count_earlier_points_below(
    points: np.ndarray, bound: np.ndarray | int, n_bits: int
) -> np.ndarray:
    """For each van der Corput point, count the preceding points that are less than ``bound``.

    A point's index is its bit reversal. Each preceding point therefore has a 0 at one of this point's set bits and
    matches all lower bits. For a given bit, those points form an arithmetic progression and can be counted directly.
    """
    count = np.zeros_like(points)
    for bit in range(n_bits):
        first, step = points & ((1 << bit) - 1), 2 << bit
        count += (points >> bit & 1) * ((bound - first + step - 1) // step)
    return count


def build_source_schedule(spark: SparkSession, n_blocks: Sequence[int]) -> DataFrame:
    """Return one row per 0-based ``slot``, with its ``source_no`` and its ``rank`` among that source's slots.

    The first 2^k points cover each of 2^k cells once, so source i gets exactly ``n_blocks[i]`` slots. Ranks are
    computed arithmetically from the points to avoid sorting the largest source.
    """
    boundaries = np.cumsum([0, *n_blocks])
    n_slots = int(boundaries[-1])
    n_bits = n_slots.bit_length()

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            index = batch["id"].to_numpy()
            points = sum(
                ((index >> bit & 1) << (n_bits - 1 - bit) for bit in range(n_bits)),
                np.zeros_like(index),
            )
            points = points[points < n_slots]
            source_no = np.searchsorted(boundaries, points, "right") - 1
            slot, n_below_end, n_below_start = (
                _count_earlier_points_below(points, bound, n_bits)
                for bound in (n_slots, boundaries[source_no + 1], boundaries[source_no])
            )
            yield slot, source_no, n_below_end - n_below_start

    index_df = spark.range(
        0, 1 << n_bits, 1, math.ceil((1 << n_bits) / POINTS_PER_TASK)
    )
    return map_batches(
        index_df, assign_slots, "slot bigint, source_no int, rank bigint"
    )


def _blocks(documents: DataFrame, block_size: int, seed: int) -> DataFrame:
    """Return the document spans that make up each source's blocks, with blocks numbered by ``rank``."""
    last_epoch = expr("int((quota - 1) div source_size)")
    epochs_df = (
        documents.filter("size > 0 and quota > 0")
        .select(
            "row_no",
            "key",
            "size",
            "source_no",
            "quota",
            explode(sequence(lit(0), last_epoch)),
        )
        .withColumnRenamed("col", "epoch")
        .withColumn("draw", xxhash64(lit(seed), "epoch", "key"))
    )
    totals_df = running_totals(
        epochs_df,
        ["source_no"],
        ["epoch", "draw", "key", "row_no"],
        {"through": col("size")},
    )
    ranks = expr(f"sequence(first div {block_size}, (stop - 1) div {block_size})")
    block_start = col("rank") * block_size
    begin = greatest("first", block_start)
    end = least("stop", block_start + block_size)
    return (
        totals_df.withColumns(
            {"first": col("through") - col("size"), "stop": least("through", "quota")}
        )
        .filter("first < stop")
        .withColumn("rank", explode(ranks))
        .withColumns(
            {
                "offset": begin - block_start,
                "start": begin - col("first"),
                "length": end - begin,
            }
        )
    )


def _document_key() -> Column:
    return content_key("source", "text")


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a data mix.

    ``spans`` defines the mix, read in ``slot`` and ``offset`` order. Each span is ``length`` words from word ``start``
    of document ``doc_id`` in a given ``epoch``. ``documents`` has one row per input row; ``row_no`` is the join key.
    """

    documents: DataFrame
    spans: DataFrame

    def _with_taken(self) -> DataFrame:
        usage_df = self.spans.groupBy("row_no").agg(F.sum("length").alias("taken"))
        return self.documents.join(usage_df, "row_no", "left").fillna(0, ["taken"])

    def ledger(self) -> DataFrame:
        """Return each document's size, source size and target, and sampled word count (``taken``), including repeats.

        ``slots`` lists the mix positions of the blocks containing those words, in ascending order.
        """
        slots = sort_array(collect_set("slot")).alias("slots")
        usage_df = self.spans.groupBy("row_no").agg(
            F.sum("length").alias("taken"), slots
        )
        columns = (
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "nvl(taken, 0) as taken",
            "source",
        )
        return self.documents.join(usage_df, "row_no", "left").selectExpr(
            *columns, "nvl(slots, array()) as slots"
        )

    def placed_documents(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``whole_documents``, each with its ``epoch`` and starting ``slot``."""
        usage_df = self.spans.groupBy("row_no", "epoch").agg(
            F.min("slot").alias("slot"), F.sum("length").alias("taken")
        )
        slots_df = (
            usage_df.join(self.documents, "row_no")
            .filter("2 * taken >= size")
            .select("key", "epoch", "slot")
        )
        deduped_df = docs.select(pack_row(docs), _document_key()).dropDuplicates(
            ["key"]
        )
        return unpack_row(
            salted_join(stored(slots_df), deduped_df, ["key"]),
            {"epoch": col("epoch"), "slot": col("slot")},
        )

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows of ``docs``, once for each epoch that includes them.

        The document that crosses its source's target is kept in full if at least half of it is sampled.
        """
        n_copies = F.sum(expr("if(size = 0, 0, (2 * taken + size) div (2 * size))"))
        counts_df = (
            self._with_taken()
            .groupBy("key")
            .agg(F.count("*").alias("n_rows"), n_copies.alias("n_copies"))
        )
        return resample_rows(docs, _document_key(), counts_df)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    scale: float = 1,
    max_epochs: float = 1,
    block_size: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``scale`` times the word count of ``docs``, which must have ``doc_id``, ``source`` and ``text``.

    Each source is capped at ``max_epochs`` times its size, and any shortfall is redistributed by weight. Targets are
    met to the word, and documents repeat only after their source is exhausted. The result is deterministic.

    Null is a valid source, and sources without a weight are not sampled. Null or blank text has size 0 and is never
    sampled. Rows with null ids and duplicate rows count as separate documents, other columns are ignored, and empty
    input produces an empty mix. The job fails if there are more than ``MAX_SOURCES`` sources.
    """
    spark = docs.sparkSession
    row_no = monotonically_increasing_id().alias("row_no")
    sizes_df = stored(
        docs.select(
            row_no,
            _document_key(),
            col("source").cast("string"),
            word_count().alias("size"),
        )
    )
    size_by_source = dict(
        collect_bounded(
            sizes_df.groupBy("source").agg(F.sum("size")), MAX_SOURCES, "sources"
        )
    )

    names = sorted(size_by_source, key=lambda name: (name is None, name))
    sizes = [size_by_source[name] for name in names]
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    limits = [max_epochs * size for size in sizes]
    targets = allocate_budget(scale * sum(sizes), source_weights, limits)
    quotas = [
        min(round(target), math.floor(limit)) for target, limit in zip(targets, limits)
    ]

    schema = (
        "source_no int, name string, source_size bigint, target double, quota bigint"
    )
    sources = create_local_df(
        spark, zip(range(len(names)), names, sizes, targets, quotas), schema
    )
    documents = sizes_df.join(broadcast(sources), col("source").eqNullSafe(col("name")))
    schedule = build_source_schedule(
        spark, [-(-quota // block_size) for quota in quotas]
    )
    spans = _blocks(documents, block_size, seed).join(schedule, ["source_no", "rank"])
    return MixPlan(
        documents,
        spans.select(
            "slot", "offset", "key.doc_id", "row_no", "epoch", "start", "length"
        ),
    )
