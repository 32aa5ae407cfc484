"""Allow or block URLs by host and path rules, without joins or Python UDFs."""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    greatest,
    left,
    lit,
    pmod,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from tabwright.llm.bloom_cascade import (
    MAX_CASCADE_BYTES,
    BloomCascade,
    CascadeTooLargeError,
)
from tabwright.llm.rows import unpack_row, pack_row
from tabwright.runtime import ScratchTables, stored

URL_PATTERN = r"://([^/?#]*)([^?#]*)"


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?``, ``#`` or the end; empty if absent."""
    return _ascii_lower(regexp_extract(coalesce(url, lit("")), URL_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path after the host, up to ``?``, ``#`` or the end; empty if the URL is null or has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), URL_PATTERN, 2)


def _build_rule_keys(rules: DataFrame) -> DataFrame:
    """Return one keyed row per valid rule. Keys are unambiguous, as hosts have no slash and paths start with one."""
    host = _ascii_lower(col("host"))
    path = coalesce(col("path"), lit(""))
    return (
        rules.select(host.alias("host"), path.alias("path"), "verdict")
        .filter(
            "verdict in ('allow', 'block') and not contains(host, '/') and (path = '' or startswith(path, '/'))"
        )
        .groupBy("host", "path")
        .agg(bool_or(col("verdict") == "block").alias("blocks"))
        .withColumn("key", concat("host", "path"))
    )


def _candidate_rules(max_labels: int, path_lengths: list[int]) -> Column:
    """Build candidate keys, comparable by length, from the ``host`` suffixes and ``path`` prefixes a rule could use."""
    labels = split(substring_index("host", ".", -max_labels), r"\.")
    hosts = transform(
        sequence(lit(1), size(labels)),
        lambda n: array_join(F.slice(labels, -n, n), "."),
    )
    lengths = F.filter(
        lit(path_lengths).cast("array<int>"), lambda length: length <= F.length("path")
    )

    def build_candidate(host: Column, length: Column) -> Column:
        key = concat(host, left("path", length))
        return struct(
            (F.length(host) + length).alias("total"),
            F.length(host).alias("of_host"),
            key.alias("key"),
        )

    return flatten(
        transform(
            hosts,
            lambda host: transform(
                lengths, lambda length: build_candidate(host, length)
            ),
        )
    )


class _HashPartition(NamedTuple):
    """The partition of keys whose hash modulo ``divisor`` equals ``remainder``."""

    divisor: int = 1
    remainder: int = 0

    def has(self, key: Column) -> Column:
        return pmod(xxhash64(key), lit(self.divisor)) == self.remainder

    def halves(self) -> tuple[_HashPartition, _HashPartition]:
        return _HashPartition(2 * self.divisor, self.remainder), _HashPartition(
            2 * self.divisor, self.remainder + self.divisor
        )


def _iter_longest_matches(
    rule_keys: DataFrame,
    candidate_keys: DataFrame,
    max_bytes: int,
    partition: _HashPartition = _HashPartition(),
) -> Iterator[Column]:
    """Yield the longest rule match in ``candidates`` per hash partition, splitting partitions until cascades fit."""
    rules, keys = (
        df.filter(partition.has(col("key"))) for df in (rule_keys, candidate_keys)
    )
    if not (n_rules := rules.count()):
        return
    size_limit = max_bytes if n_rules > 1 else math.inf
    try:
        rule_filter = BloomCascade.build(rules, keys, size_limit)
        block_filter = BloomCascade.build(rules.filter("blocks"), rules, size_limit)
    except CascadeTooLargeError:
        candidate_keys = (
            candidate_keys
            if partition.divisor > 1
            else stored(candidate_keys.distinct())
        )
        for subpartition in partition.halves():
            yield from _iter_longest_matches(
                rule_keys, candidate_keys, max_bytes, subpartition
            )
    else:
        matches = F.filter(
            "candidates",
            lambda x: partition.has(x["key"]) & rule_filter.contains(x["key"]),
        )
        yield array_max(
            transform(
                matches,
                lambda x: x.withField("blocks", block_filter.contains(x["key"])),
            )
        )


def _with_best_rule(urls: DataFrame, rule_keys: DataFrame, max_bytes: int) -> DataFrame:
    """Add the ``best`` matching rule.

    Rows are materialized between hash partitions so that each task receives only one partition's cascades.
    """
    matches = _iter_longest_matches(
        rule_keys, urls.select(explode("candidates.key").alias("key")), max_bytes
    )
    result = urls.withColumn(
        "best", next(matches, lit(None).cast("struct<key: string, blocks: boolean>"))
    )
    with ScratchTables(urls.sparkSession) as scratch:
        checkpoint = None
        for best in matches:
            prev_checkpoint, checkpoint = checkpoint, scratch.store(result)
            if prev_checkpoint:
                scratch.free(prev_checkpoint)
            result = checkpoint.withColumn("best", greatest("best", best))
        return stored(result) if checkpoint else result


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_cascade_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to a DataFrame with a ``url`` column.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule matches its host and all subdomains when
    its path is a prefix of the URL's path. The longest match wins, with ties broken by the longer host; a rule listed
    with both verdicts blocks. If no rule matches, ``rule`` is null and the verdict is ``default``.

    Rules are looked up in Bloom filter cascades built over all candidate keys of ``pages``, which is read twice and
    must not change between reads. Large rule sets are recursively hash-partitioned until each cascade fits in
    ``max_cascade_bytes`` or holds one rule. Each additional partition costs another pass over the rows, but no join.

    A null URL, or one without ``://``, has an empty host and path. Rules with a null host or verdict are ignored,
    and a null path is treated as empty. All rows are preserved, including duplicates; the four output columns
    overwrite existing columns of the same name.
    """
    rule_keys = stored(_build_rule_keys(rules))
    max_labels, lengths = rule_keys.agg(
        F.max(size(split("host", r"\."))), collect_set(F.length("path"))
    ).first()
    urls = pages.select(
        pack_row(pages),
        url_host(col("url")).alias("host"),
        url_path(col("url")).alias("path"),
    )
    urls = urls.withColumn(
        "candidates", _candidate_rules(max_labels or 1, sorted(lengths))
    )
    result = _with_best_rule(urls, rule_keys, max_cascade_bytes).selectExpr(
        "*", "best.key as rule", "best.blocks"
    )
    verdict = (
        when(col("rule").isNull(), default)
        .when(col("blocks"), "block")
        .otherwise("allow")
    )
    return unpack_row(
        result,
        {name: col(name) for name in ("host", "path", "rule")} | {"verdict": verdict},
    )
