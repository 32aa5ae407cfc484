"""A Merkle manifest of a dataset: one root hash that commits to every row, and an inclusion proof for each row.

A leaf's rank in base ``arity`` encodes its path from the root. Grouping by all but the last digit collects siblings
under a new parent, so a few such aggregations nest a block of leaves into one struct. The block digests are the nodes
of the next tier. Proofs then propagate top-down: each block receives its proof and is exploded into per-leaf proofs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    first,
    flatten,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    reduce,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tabwright.functions.values import column
from tabwright.operators.running_totals import running_totals
from tabwright.runtime import create_local_df, stored

PROOF_TYPE = "array<struct<before: array<string>, after: array<string>>>"


def _digest(parts: Column) -> Column:
    return sha2(array_join(parts, ""), 256)


def leaf_digest(values: Sequence[Column]) -> Column:
    """Return the hex SHA-256 of the values in order, each encoded as ``<UTF-8 byte count>:<text>``, or ``-`` if null."""
    texts = [value.cast("string") for value in values]
    encoded = [
        coalesce(concat(octet_length(text).cast("string"), lit(":"), text), lit("-"))
        for text in texts
    ]
    return sha2(concat(*encoded), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof. It matches the manifest's root only if both are authentic."""
    return reduce(
        proof,
        leaf,
        lambda node, step: _digest(concat(step["before"], array(node), step["after"])),
    )


def proof_digest(proof: Column) -> Column:
    """Return the SHA-256 of a proof's sibling digests, ordered from leaf to root and from left to right."""
    return _digest(
        flatten(transform(proof, lambda step: concat(step["before"], step["after"])))
    )


def _siblings_sql(side: str) -> str:
    """Build SQL to re-split one side of a ``step`` into digests, since any split of its text gives the same root."""
    return f"regexp_extract_all(array_join(step.{side}, ''), '.{{64}}', 0)"


def _get_verified_entries(manifest: DataFrame, key: Column, root: str) -> DataFrame:
    """Return the distinct ``(key, leaf, path, runs)`` entries that verify against ``root``. Both arrays are root-first.

    ``path`` holds each ancestor's index in its sibling group, and ``runs`` that group's digests, with null at the index.
    """
    before = _siblings_sql("before")
    after = _siblings_sql("after")
    path = expr(f"transform(reverse(proof), step -> size({before})) as path")
    siblings = expr(
        f"transform(reverse(proof), step -> concat({before}, array(string(null)), {after})) as runs"
    )
    verified = manifest.filter(folded_root(col("leaf"), col("proof")) == root)
    return verified.select(key.alias("key"), "leaf", path, siblings).distinct()


def _find_missing_nodes(entries: DataFrame) -> DataFrame:
    """Return, in a ``leaf`` column, the nodes that appear as a sibling in some proof but lie on no proof's path.

    Every proof hits the top sibling group, but partial aggregation cuts that to one index set per task before the shuffle.
    """
    steps = entries.selectExpr("path", "posexplode(runs) as (level, run)")
    sibling_groups = steps.groupBy(expr("slice(path, 1, level)")).agg(
        expr("collect_set(path[level]) as visited"), expr("max(run) as run")
    )
    nodes = sibling_groups.selectExpr("visited", "posexplode(run) as (place, leaf)")
    return nodes.filter("not array_contains(visited, place)").select("leaf")


def _ranked(nodes: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add each node's zero-based ``rank`` within its ``tree``, and the tree's ``n_nodes``."""
    numbered = running_totals(nodes, ["tree"], order_by, {"place": lit(1)})
    return numbered.selectExpr(
        "tree", "place - 1 as rank", "place_all as n_nodes", "node"
    )


@dataclass(frozen=True)
class MerkleManifest:
    """Builds one Merkle tree per ``part`` value over rows sorted by ``key``, and a top-level tree over their roots.

    While a level has several nodes, each group of ``arity`` (the last may have as few as one) is replaced by the SHA-256
    of its hex digests. A single leaf is its own root. No aggregation group holds more than ``arity ** block_levels``
    nodes, regardless of partition size, and the result does not depend on ``block_levels``.

    Null keys and partition values sort first, and null hashes differently from the empty string. Ties on the key are
    broken by leaf digest; each duplicate row gets its own leaf and proof. Texts of any length are hashed in full,
    columns outside ``fields`` are ignored, and an empty table produces an empty manifest.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    key: str = "doc_id"
    part: str = "lang"
    arity: int = 8
    block_levels: int = 3

    def __post_init__(self) -> None:
        if self.arity < 2 or self.block_levels < 1:
            raise ValueError(
                "A node needs room for two children, and a block for one level."
            )

    def build(
        self, df: DataFrame, passthrough: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Return each row's key, ``leaf``, partition ``subroot``, ``root``, ``proof`` and any ``passthrough`` columns.

        A proof has one step per level, with the siblings ``before`` and ``after`` the node on the path to the root.
        """
        passthrough = {self.key: column(self.key), **(passthrough or {})}
        leaf = struct(
            leaf_digest([column(name) for name in self.fields]).alias("digest"),
            struct(*[value.alias(name) for name, value in passthrough.items()]).alias(
                "load"
            ),
        )
        # A unique row id lets range partitioning spread duplicate rows across partitions.
        row_id = monotonically_increasing_id().alias("arrival")
        leaves = stored(
            df.select(column(self.part).alias("tree"), leaf.alias("node"), row_id)
        )
        leaves = leaves.withColumns(
            {"key": col("node.load")[self.key], "digest": col("node.digest")}
        )
        max_nodes, n_parts = (
            leaves.groupBy("tree").count().agg(F.max("count"), count("*")).first()
        )

        def prove_subroots(roots: DataFrame) -> DataFrame:
            subroots = roots.selectExpr("0 as tree", "tree as part", "node")
            proofs = self._prove(
                _ranked(subroots, ["part"]), n_parts, _init_root_proofs
            )
            return proofs.withColumn(
                "above", col("above").withField("subroot", col("node.digest"))
            )

        proofs = self._prove(
            _ranked(leaves, ["key", "digest", "arrival"]),
            max_nodes or 0,
            prove_subroots,
        )
        key, *extra_columns = [
            col("node.load")[name].alias(name) for name in passthrough
        ]
        digests = col("node.digest").alias("leaf"), "above.subroot", "above.root"
        return proofs.select(key, *digests, "above.proof", *extra_columns)

    def audit(self, df: DataFrame, copy_col: str) -> DataFrame:
        """Build the manifest of ``df`` and verify the copy of each row held in the struct column ``copy_col``.

        Adds ``folded_root``, recomputed from the copy and the row's proof, and ``verified``, true if it equals the root.
        """
        manifest = self.build(
            df,
            {
                "copy_leaf": leaf_digest(
                    [column(copy_col)[name] for name in self.fields]
                )
            },
        )
        audited = manifest.withColumn(
            "folded_root", folded_root(col("copy_leaf"), col("proof"))
        ).drop("copy_leaf")
        return audited.withColumn("verified", col("folded_root") == col("root"))

    def verify(self, df: DataFrame, manifest: DataFrame, root: str) -> DataFrame:
        """Verify a dataset against a stored manifest, trusting only ``root``.

        Returns, per key and ``leaf``, ``n_rows`` in the dataset, ``n_proofs`` (valid proofs at distinct tree positions)
        and a ``status``: "intact" if the counts match, "missing" if there are fewer rows than proofs, and otherwise
        "unproven". A modified row is therefore reported twice: missing under its old leaf and unproven under its new one.

        Rows deleted from both the dataset and the manifest leave a gap in the tree. Each maximal subtree without a proof
        is reported as "withheld", with its digest and a null key; if no proof is valid, that is the root. The dataset
        therefore matches ``root`` if and only if every status is "intact".
        """
        leaf = leaf_digest([column(name) for name in self.fields]).alias("leaf")
        row_leaves = df.select(
            column(self.key).alias("key"), leaf, lit(True).alias("is_row")
        )
        entries = stored(_get_verified_entries(manifest, column(self.key), root))
        root_df = create_local_df(df.sparkSession, [[root]], "leaf string").dropna()
        gaps = root_df if entries.isEmpty() else _find_missing_nodes(entries)

        grouped = row_leaves.unionByName(
            entries.selectExpr("key", "leaf", "false as is_row")
        ).groupBy("key", "leaf")
        counts = grouped.agg(
            count_if("is_row").alias("n_rows"),
            count_if(~col("is_row")).alias("n_proofs"),
        )
        status = "case when n_rows = n_proofs then 'intact' when n_rows < n_proofs then 'missing' else 'unproven' end"
        withheld = gaps.selectExpr(
            "null as key",
            "leaf",
            "0L as n_rows",
            "0L as n_proofs",
            "'withheld' as status",
        )
        return (
            counts.withColumn("status", expr(status))
            .unionByName(withheld)
            .withColumnRenamed("key", self.key)
        )

    def _prove(
        self,
        nodes: DataFrame,
        max_nodes: int,
        prove_roots: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Return ``(node, above)`` for ranked nodes, at most ``max_nodes`` per tree. ``above`` has the proof and roots.

        ``prove_roots`` returns the same columns for the root node of each tree.
        """
        if max_nodes <= 1:
            return prove_roots(nodes)
        depth = next(
            n
            for n in range(1, self.block_levels + 1)
            if self.arity**n >= max_nodes or n == self.block_levels
        )
        blocks = stored(self._rolled_up(nodes, depth))
        digests = blocks.withColumn(
            "node", expr("struct(node.digest, struct(tree, rank) as load)")
        )
        block_proofs = self._prove(
            digests, -(-max_nodes // self.arity**depth), prove_roots
        ).select("node.load.*", "above")
        proofs = (
            blocks.unionByName(block_proofs, allowMissingColumns=True)
            .groupBy("tree", "rank")
            .agg(
                *[
                    first(name, ignorenulls=True).alias(name)
                    for name in ("node", "above")
                ]
            )
        )
        for _ in range(depth):
            proofs = proofs.select(inline(transform("node.children", _with_proof)))
        return proofs

    def _rolled_up(self, nodes: DataFrame, depth: int) -> DataFrame:
        """Aggregate each block of ``arity ** depth`` nodes into one nested node, using a single shuffle."""
        digits = {
            f"digit_{level}": expr(f"rank div {self.arity**level} % {self.arity}")
            for level in range(depth)
        }
        nodes = nodes.withColumns(
            {**digits, "rank": expr(f"rank div {self.arity**depth}")}
        )
        nodes = nodes.repartition("tree", "rank")
        digit_columns = list(digits)
        for level, digit in enumerate(digit_columns):
            children = sort_array(collect_list(struct(digit, "node")))["node"].alias(
                "children"
            )
            # A tree already reduced to one node keeps its digest without rehashing.
            is_level = col("n_nodes") > 1
            digest = when(is_level, _digest(col("children.digest"))).otherwise(
                col("children")[0]["digest"]
            )
            parent = struct(
                digest.alias("digest"), is_level.alias("is_level"), "children"
            )
            nodes = nodes.groupBy(
                "tree", "rank", "n_nodes", *digit_columns[level + 1 :]
            ).agg(children)
            nodes = nodes.withColumns(
                {"node": parent, "n_nodes": expr(f"(n_nodes - 1) div {self.arity} + 1")}
            )
        return nodes.drop("children")


def _with_proof(child: Column, place: Column) -> Column:
    """Attach a proof to a child of ``node`` by prepending the child's siblings to the parent's proof."""
    digests = col("node.children.digest")
    proof = col("above.proof")
    step = struct(
        F.slice(digests, 1, place).alias("before"),
        F.slice(digests, place + 2, size(digests)).alias("after"),
    )
    proof = when(col("node.is_level"), concat(array(step), proof)).otherwise(proof)
    return struct(
        child.alias("node"), col("above").withField("proof", proof).alias("above")
    )


def _init_root_proofs(top: DataFrame) -> DataFrame:
    return top.selectExpr(
        "node",
        f"struct(cast(array() as {PROOF_TYPE}) as proof, node.digest as root) as above",
    )
