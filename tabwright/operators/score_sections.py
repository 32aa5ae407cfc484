"""Cutting each group's scores into consecutive sections, which tasks can rank side by side.

A task sorts a chunk of its rows and sends every section its stretch of them as one block. A score then costs a few
bytes in the shuffle, and not a whole row with its group's name.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import rand
from pyspark.sql.types import StructField, StructType

from tabwright.runtime import distribute_library, get_shuffle_partitions

ROWS_PER_SECTION = 500_000
SAMPLE_SIZE = 20_000


def iter_chunks(batches: Iterable[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    """The batches as tables of ``n_rows``; the last may be shorter."""
    held, room = [], n_rows
    for batch in batches:
        while len(batch) >= room:
            yield pa.Table.from_batches([*held, batch[:room]]).combine_chunks()
            batch, held, room = batch[room:], [], n_rows
        held.append(batch)
        room -= len(batch)
    if room < n_rows:
        yield pa.Table.from_batches(held).combine_chunks()


def groups(rows: pa.Table, by: Sequence[str]) -> Iterator[pa.Table]:
    """The rows of each group, in their order."""
    if by:
        numbered = rows.select(by).append_column(
            "_place", pa.array(np.arange(len(rows)))
        )
        for places in numbered.group_by(by, use_threads=False).aggregate(
            [("_place", "list")]
        )["_place_list"]:
            yield rows.take(places.values)
    elif len(rows):
        yield rows


def get_group_key(group: pa.Table, by: Sequence[str]) -> tuple:
    """The values that a group's rows share."""
    return tuple(group[name][0].as_py() for name in by)


def with_group_key(
    group: pa.Table, by: Sequence[str], columns: Mapping[str, object]
) -> pa.Table:
    """New rows for a group: its columns ``by``, and then ``columns``."""
    first = np.zeros(len(next(iter(columns.values()))), np.int64)
    return pa.table({**{name: group[name][:1].take(first) for name in by}, **columns})


def keyed_schema(frame: DataFrame, by: Sequence[str], columns: str) -> StructType:
    """The schema of ``with_key``'s rows."""
    keys = [
        StructField(field.name, field.dataType) for field in frame.select(*by).schema
    ]
    return StructType([*keys, *StructType.fromDDL(columns)])


def pack_segments(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The bytes of the stretches of ``values`` that begin at ``starts``."""
    return pa.array(
        [stretch.tobytes() for stretch in np.split(values, starts[1:])], pa.binary()
    )


def unpack_segments(blocks: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """The values of ``packed`` stretches, one after another."""
    return np.frombuffer(b"".join(blocks.to_pylist()), dtype)


class SectionBoundaries(NamedTuple):
    """The scores at which each group is cut. They decide only how evenly the work is shared, and never a result."""

    cuts: Mapping[str, np.ndarray]

    @classmethod
    def of(cls, scored: DataFrame, by: Sequence[str]) -> SectionBoundaries:
        """Cut at the quantiles of a sample, into sections of up to about ``ROWS_PER_SECTION`` rows."""
        distribute_library(scored.sparkSession)
        sample = (
            scored.select(*by, "score", rand(0).alias("_draw"))
            .orderBy("_draw")
            .limit(SAMPLE_SIZE)
            .toArrow()
        )
        sampled_share = sample["_draw"].to_numpy().max(initial=0)
        step = max(
            1,
            int(
                min(
                    ROWS_PER_SECTION * sampled_share,
                    len(sample) / get_shuffle_partitions(scored.sparkSession),
                )
            ),
        )
        return cls(
            {
                repr(get_group_key(it, by)): np.sort(it["score"].to_numpy())[step::step]
                for it in groups(sample, by)
            }
        )

    def locate(self, key: tuple, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The section of each of a group's scores, and the number of cuts that it equals.

        Sections rise with the scores, and a score that equals a cut has one to itself.
        """
        cuts = self.cuts.get(repr(key), np.empty(0))
        below, up_to = (
            np.searchsorted(cuts, scores, side) for side in ("left", "right")
        )
        return below + up_to, up_to - below
