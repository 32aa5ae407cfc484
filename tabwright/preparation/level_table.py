"""One-hot encoding for high-cardinality columns.

``CategoryEncoder`` embeds its categories in the query plan and gives every row one element per category. Here they
stay in a table and each row stores only its own category indices, so row size depends only on the number of columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    from_json,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from tabwright.functions.values import column
from tabwright.operators.running_totals import running_totals
from tabwright.runtime import (
    MAX_BROADCAST_BYTES,
    MAX_BROADCAST_ROWS,
    materialize,
    salted_join,
    stored,
)

MAX_VECTOR_SIZE = 2**31 - 1


@dataclass(frozen=True)
class CategoryIndex:
    """A category-to-index mapping. Its only state is ``levels``, a reusable ``(position, column_name, value)`` table.

    Positions are zero-based and continue across columns. Each column's categories are in code-point order, nulls last.
    """

    levels: DataFrame
    max_broadcast_levels: int = MAX_BROADCAST_ROWS

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> CategoryIndex:
        """Index the distinct values of ``columns``, cast to strings, in a single scan."""
        values = array(*[column(name).cast("string") for name in columns])
        distinct_df = df.select(
            posexplode(values).alias("column_no", "value")
        ).distinct()
        order_by = ["column_no", "is_null", "value"]
        ranked = running_totals(
            distinct_df.withColumn("is_null", isnull("value")),
            [],
            order_by,
            {"place": lit(1)},
        )
        name_col = lit(list(columns))[col("column_no")].alias("column_name")
        return cls(
            stored(
                ranked.select((col("place") - 1).alias("position"), name_col, "value")
            )
        )

    @cached_property
    def _columns(self) -> list[Row]:
        n_bytes = F.sum(coalesce(octet_length("value"), lit(0))).alias("n_bytes")
        start = F.min("position").alias("start")
        stats_df = self.levels.groupBy("column_name").agg(
            start, count("*").alias("n"), n_bytes
        )
        return sorted(stats_df.collect(), key=lambda stats: stats.start)

    @property
    def n_levels(self) -> int:
        """The total number of categories across all columns."""
        return sum(stats.n for stats in self._columns)

    def with_positions(self, df: DataFrame, output_col: str = "positions") -> DataFrame:
        """Add each row's category indices in ascending order. Unseen values, including unseen nulls, are skipped.

        Columns with a small category table use a broadcast join. The rest use a salted shuffle join, so that neither
        frequent categories nor duplicate rows cause skew.
        """
        if self.n_levels > MAX_VECTOR_SIZE:
            raise ValueError(
                f"{self.n_levels:,} levels are more than a Spark ML vector can hold."
            )
        encoded = df.select(
            struct("*").alias("row"), array().cast("array<int>").alias("positions")
        )
        for stats in self._columns:
            # Structs compare equal when their null fields match, so a struct join key makes the join null-safe.
            lookup_df = self.levels.filter(col("column_name") == stats.column_name)
            lookup_df = lookup_df.select(
                struct("value").alias("level"), col("position").cast("int")
            )
            value = col("row")[stats.column_name].cast("string").alias("value")
            encoded = encoded.withColumn("level", struct(value))
            if (
                stats.n <= self.max_broadcast_levels
                and stats.n_bytes <= MAX_BROADCAST_BYTES
            ):
                encoded = encoded.join(broadcast(lookup_df), "level", "left")
            else:
                with_row_ids = materialize(
                    encoded.withColumn("row_no", monotonically_increasing_id())
                )
                encoded = salted_join(with_row_ids, lookup_df, ["level"], "left")
            encoded = encoded.selectExpr(
                "row", "array_compact(array_append(positions, position)) as positions"
            )
        passthrough_cols = [
            col("row")[name].alias(name) for name in df.drop(output_col).columns
        ]
        return encoded.select(*passthrough_cols, col("positions").alias(output_col))

    def with_vector(self, df: DataFrame, output_col: str = "features") -> DataFrame:
        """Add a sparse Spark ML vector with a 1 at each of the row's category indices."""
        ones = array_repeat(lit(1.0), array_size(column(output_col)))
        fields = {
            "type": lit(0),
            "size": lit(self.n_levels),
            "indices": column(output_col),
            "values": ones,
        }
        vector_struct = struct(
            *[value.alias(field) for field, value in fields.items()]
        ).alias("vector")
        # No SQL function builds a sparse vector, but the JSON parser can, without needing a Python worker.
        vector = from_json(
            to_json(struct(vector_struct)), StructType().add("vector", VectorUDT())
        )["vector"]
        return self.with_positions(df, output_col).withColumn(output_col, vector)
