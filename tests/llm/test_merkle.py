"""Compare the manifest with a reference Merkle tree built node by node. All documents and corruptions are synthetic."""

from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql.functions import col, expr, struct

from tabwright.llm import jobs, jobs_sql
from tabwright.llm.merkle import PROOF_TYPE, MerkleManifest, proof_digest
from tabwright.llm.tables import DOCUMENTS
from tabwright.runtime import create_local_df, stored
from tests.helpers import assert_matches_sql, assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS

ROW_COUNTS_BY_LANG = {
    "en": 513,
    "fr": 64,
    "de": 9,
    None: 8,
    "": 1,
    "é": 2,
    "Z": 1,
    "😀": 1,
    "￿": 1,
}
ROWS = [
    (7 * i % 600, f"text {i}", lang, "web", i)
    for lang, size in ROW_COUNTS_BY_LANG.items()
    for i in range(size)
]
ROWS += [(doc_id, text, "odd", None, None) for doc_id, text in EDGE_CASE_TEXTS] + [
    (5, "copy", "odd", "-", -1)
] * 90


def corpus(spark, rows):
    conflicting_cols = [
        f"'extra' as {name}"
        for name in ("tree", "node", "rank", "key", "leaf", "digest", "place")
    ]
    return create_local_df(spark, rows, DOCUMENTS.ddl).selectExpr(
        "*", *conflicting_cols
    )


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def nulls_first_key(value):
    return value is not None, value.encode() if isinstance(value, str) else value or 0


def reference_merkle_tree(nodes, arity):
    """Return the root hash and an inclusion proof for each input node."""
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        for leaf_idx, proof in enumerate(proofs):
            node_idx = leaf_idx // span
            start = node_idx - node_idx % arity
            proof.append((nodes[start:node_idx], nodes[node_idx + 1 : start + arity]))
        nodes, span = [
            digest(nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ], span * arity
    return nodes[0], proofs


def reference_manifest(rows, arity):
    leaves = []
    for doc_id, text, lang, source, n_chars in rows:
        values = doc_id, source, lang, n_chars, text
        leaf = digest(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
        leaves.append((nulls_first_key(lang), nulls_first_key(doc_id), leaf, doc_id))
    partitions = [
        list(partition)
        for _, partition in groupby(sorted(leaves), key=lambda leaf: leaf[0])
    ]
    subtrees = [
        reference_merkle_tree([leaf[2] for leaf in partition], arity)
        for partition in partitions
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    for partition, (subroot, proofs), subroot_proof in zip(
        partitions, subtrees, subroot_proofs
    ):
        yield from (
            (doc_id, leaf, subroot, root, proof + subroot_proof)
            for (*_, leaf, doc_id), proof in zip(partition, proofs)
        )


@pytest.mark.parametrize("arity, block_levels", [(8, 3), (8, 1), (3, 2)])
def test_manifest_matches_reference(spark, many_partitions, arity, block_levels):
    manifest = MerkleManifest(arity=arity, block_levels=block_levels).build(
        corpus(spark, ROWS)
    )
    assert_same_rows(manifest.collect(), reference_manifest(ROWS, arity))
    assert "Join" not in manifest._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("n_rows", [0, 1, 2])
def test_empty_and_tiny_tables(spark, n_rows):
    manifest = MerkleManifest().build(corpus(spark, ROWS[:n_rows]))
    assert_same_rows(
        manifest.collect(), reference_manifest(ROWS[:n_rows], 8) if n_rows else []
    )


def test_only_unchanged_copies_pass_audit(spark):
    modified_text = expr(
        "case doc_id when 7 then upper(text) when 1 then coalesce(text, '') else text end"
    )
    docs = corpus(spark, ROWS).withColumn(
        "copy", struct(*DOCUMENTS.columns).withField("text", modified_text)
    )
    audit = MerkleManifest().audit(docs, "copy").collect()
    changed = docs.filter("not text <=> copy.text").select("doc_id").collect()
    assert len(audit) == len(ROWS) and {row.doc_id for row in changed} == {1, 7}
    assert_same_rows([[row.doc_id] for row in audit if not row.verified], changed)


def test_verify_reports_modified_missing_added_and_forged_rows(spark):
    tree = MerkleManifest()
    rows = [(i, f"text {i}", "en", "web", 6) for i in range(20)]
    manifest = stored(tree.build(corpus(spark, rows)))
    tampered_rows = [
        (0, "altered", "en", "web", 6),
        *rows[2:],
        rows[3],
        (99, "added", "en", "web", 5),
    ]
    forged_df = tree.build(corpus(spark, tampered_rows)).filter("doc_id = 99")
    status_df = tree.verify(
        corpus(spark, tampered_rows), manifest.union(forged_df), manifest.first().root
    )
    failures = (
        status_df.filter("status != 'intact'").select("doc_id", "status").collect()
    )
    assert_same_rows(
        failures,
        [
            (0, "missing"),
            (0, "unproven"),
            (1, "missing"),
            (3, "unproven"),
            (99, "unproven"),
        ],
    )


SMALL_CORPUS = [(i, f"text {i}", "en", "web", 6) for i in range(20)]


@pytest.fixture(scope="module")
def twenty_proofs(spark):
    return stored(MerkleManifest().build(corpus(spark, SMALL_CORPUS)))


def collect_integrity_failures(spark, rows, manifest, root):
    status_df = MerkleManifest().verify(corpus(spark, rows), manifest, root)
    return (
        status_df.filter("status != 'intact'")
        .select("doc_id", "leaf", "status")
        .collect()
    )


@pytest.mark.parametrize(
    "merged", [False, True], ids=["plain proofs", "siblings run together"]
)
def test_verify_detects_rows_dropped_or_duplicated_with_their_proofs(
    spark, twenty_proofs, merged
):
    _, leaves, _, (root, *_), _ = zip(*reference_manifest(SMALL_CORPUS, 8))
    partial_manifest = twenty_proofs.filter(
        "doc_id != 2 and doc_id not between 8 and 15"
    )
    if merged:
        sibling_exprs = ", ".join(
            f"array(array_join(step.{side}, '')) as {side}"
            for side in ("before", "after")
        )
        partial_manifest = partial_manifest.withColumn(
            "proof", expr(f"transform(proof, step -> struct({sibling_exprs}))")
        )
    rows = [*SMALL_CORPUS[:2], *SMALL_CORPUS[3:8], *SMALL_CORPUS[16:], SMALL_CORPUS[19]]
    failures = collect_integrity_failures(
        spark, rows, partial_manifest.union(twenty_proofs.filter("doc_id = 19")), root
    )
    withheld_nodes = [
        (None, node, "withheld") for node in (leaves[2], digest(leaves[8:16]))
    ]
    assert_same_rows(failures, [*withheld_nodes, (19, leaves[19], "unproven")])


def test_empty_manifest_reports_root_as_withheld(spark, twenty_proofs):
    root = twenty_proofs.first().root
    empty_manifest = twenty_proofs.limit(0)
    assert_same_rows(
        collect_integrity_failures(spark, [], empty_manifest, root),
        [(None, root, "withheld")],
    )
    assert not collect_integrity_failures(spark, [], empty_manifest, None)


def test_unmodified_dataset_with_duplicates_and_edge_cases_is_intact(spark):
    entries = list(reference_manifest(ROWS, 8))
    schema = (
        f"doc_id bigint, leaf string, subroot string, root string, proof {PROOF_TYPE}"
    )
    status_df = MerkleManifest().verify(
        corpus(spark, ROWS), create_local_df(spark, entries, schema), entries[0][3]
    )
    assert_same_rows(
        status_df.groupBy("status").sum("n_rows").collect(), [("intact", len(ROWS))]
    )


def test_job_matches_sql(spark, small_tables):
    manifest = jobs.document_manifest(spark, small_tables)
    digests = manifest.withColumn("proof_sha256", proof_digest(col("proof"))).drop(
        "proof"
    )
    assert_matches_sql(digests, jobs_sql.DOCUMENT_MANIFEST_DIGESTS, small_tables)
