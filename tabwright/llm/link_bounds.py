"""Count the links among many near-duplicates without pairwise comparison.

Two sets that contain ``a`` and ``b`` shingles of a third set, the *centre*, share at least ``a + b - |centre|``. Testing
this bound against the threshold reduces to one number per set, its *slack*: two sets are guaranteed to link if their
slacks sum to 0 or more. Members are bucketed into a few *bands* by slack. Links between two bands that pass this test
are counted from the band sizes, so only the remaining band pairs need comparing. Results are exact for any centre; a
good one just prunes more comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, xxhash64

from tabwright.llm.batches import Columns, map_batches
from tabwright.runtime import materialize_lookup_table, stored

# The band of the centre itself. Bands below -MAX_BAND can never pass the slack test, so they are merged.
MAX_BAND = 8


class LinkBounds(NamedTuple):
    """The links guaranteed by the overlap bound, and the candidates that still need comparing.

    ``links`` gives each ``node`` its guaranteed ``n_links`` and an ``anchor`` it is connected to. ``in_doubt`` holds the
    unresolved band pairs, ``left`` and ``right``. ``members`` holds the sets, with their band id as ``cohort``.
    """

    links: DataFrame
    in_doubt: DataFrame
    members: DataFrame


def slack_band(
    shingles: np.ndarray, centre: np.ndarray, numerator: int, denominator: int
) -> int:
    """Floor a set's slack at threshold ``numerator / denominator`` to a band, scaled so the centre is ``MAX_BAND``."""
    overlap = len(np.intersect1d(shingles, centre, assume_unique=True))
    slack = (denominator + numerator) * (
        2 * overlap - len(centre)
    ) - 2 * numerator * len(shingles)
    return max(
        MAX_BAND * slack // max((denominator - numerator) * len(centre), 1),
        -MAX_BAND - 1,
    )


def _unpack_shingle_sets(packed: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(shingles or b"", np.int64) for shingles in packed.to_pylist()]


def _compute_centre(block: pa.Table) -> pa.Table:
    """Return the shingles that appear in more than half of a block's sets."""
    shingles, counts = np.unique(
        np.concatenate(_unpack_shingle_sets(block["shingles"])), return_counts=True
    )
    return pa.table(
        {
            "left": block["cohort"][:1],
            "centre": [shingles[2 * counts > len(block)].tobytes()],
        }
    )


def _assign_bands(
    pairs: DataFrame, members: DataFrame, numerator: int, denominator: int
) -> DataFrame:
    """Assign a ``band`` to the members of both cohorts in each pair, relative to the left cohort's centre."""
    centres = (
        members.filter("block = 0")
        .groupBy("cohort")
        .applyInArrow(_compute_centre, "left bigint, centre binary")
    )
    pair_cohorts = pairs.join(centres, "left", "left").selectExpr(
        "left",
        "right",
        "centre",
        "explode(array_distinct(array(left, right))) as cohort",
    )
    pair_members = members.drop("block").join(
        materialize_lookup_table(pair_cohorts), "cohort"
    )
    schema = (
        pair_members.drop("centre")
        .withColumns({"size": lit(0).cast("bigint"), "band": lit(0)})
        .schema
    )
    passthrough_columns = schema.names[:-2]

    def compute_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            sets = _unpack_shingle_sets(batch["shingles"])
            bands = [
                slack_band(*pair, numerator, denominator)
                for pair in zip(sets, _unpack_shingle_sets(batch["centre"]))
            ]
            yield *(batch[name] for name in passthrough_columns), list(
                map(len, sets)
            ), bands

    banded = map_batches(pair_members, compute_bands, schema)
    return stored(
        banded.withColumn("band_id", xxhash64("left", "right", "cohort", "band"))
    )


def compute_link_bounds(
    pairs: DataFrame, members: DataFrame, numerator: int, denominator: int
) -> LinkBounds:
    """Find the guaranteed links and unresolved band pairs between cohorts ``left`` and ``right``, which may be equal.

    ``members`` has one row per set: ``node``, ``n_rows`` (number of copies), ``cohort``, ``block`` and ``shingles``.
    The cost is linear in the members of each pair, and a pair has a fixed number of bands.
    """
    banded = _assign_bands(pairs, members, numerator, denominator)
    aggregates = F.sum("n_rows").alias("n_rows"), F.min("node").alias("first")
    bands = stored(
        banded.groupBy("left", "right", "cohort", "band", "band_id").agg(*aggregates)
    )
    band_pairs = (
        bands.alias("a")
        .join(bands.alias("b"), ["left", "right"])
        .filter("left = right or a.cohort != b.cohort")
    )
    is_guaranteed = expr("a.band + b.band >= 0")
    # A band that passes the slack test with any band also passes it with the highest, so one anchor connects them all.
    guaranteed_links = (
        band_pairs.filter(is_guaranteed)
        .groupBy("a.band_id")
        .agg(
            expr("sum(b.n_rows) as n_partners"),
            expr("bool_or(a.band_id = b.band_id) as with_itself"),
            expr("max_by(b.first, b.band) as anchor"),
        )
    )
    n_links_sql = "n_partners - if(with_itself, n_rows, 0) as n_links"
    return LinkBounds(
        banded.join(materialize_lookup_table(guaranteed_links), "band_id").selectExpr(
            "node", "anchor", n_links_sql
        ),
        band_pairs.filter(~is_guaranteed)
        .filter("a.band_id <= b.band_id")
        .selectExpr("a.band_id as left", "b.band_id as right"),
        banded.selectExpr("node", "n_rows", "size", "shingles", "band_id as cohort"),
    )
