"""Document quality scoring with hierarchical empirical Bayes.

A logistic regression on text statistics and word features gives each document's log-likelihood ratio. Its prior comes
from the other documents under the same path, shrunk toward the rest of the host, which is shrunk toward the corpus.
The shrinkage at each level is estimated from the between-path and between-host variance (Jewell 1975).
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    log,
    pmod,
    regexp_extract,
    tanh,
    when,
    xxhash64,
)

from tabwright.llm.batches import Columns, map_texts, sanitized_text
from tabwright.llm.rows import content_key, unpack_row, pack_row, exclude_keys
from tabwright.llm.url_filter import url_host, url_path
from tabwright.llm.word_evidence import WordLogRatios, iter_word_buckets
from tabwright.runtime import materialize_lookup_table, stored

# The fraction of a text's bytes in each of these classes is a feature.
BYTE_CLASSES = {
    "upper": string.ascii_uppercase,
    "digits": string.digits,
    "prose_marks": ".,;:?'\"()-",
    "symbols": "!#$%&*+/<=>@[\\]^_`{|}~",
    "line_ends": "\n",
    "blanks": " \t",
}
WORD_FEATURES = (
    "distinct_words",
    "top_word",
    "repeated_neighbours",
    "repeated_lines",
    "shortness",
)
_BYTE_CLASS_MASKS = np.array(
    [[chr(byte) in chars for chars in BYTE_CLASSES.values()] for byte in range(256)],
    float,
)

L2_PENALTY = 1.0
MIN_PRIOR_WEIGHT, MAX_PRIOR_WEIGHT = 1.0, 1e9
MIN_PRIOR = 1e-4


def text_features(texts: pa.StringArray, word_ratios: WordLogRatios) -> Columns:
    """Return a feature vector for each text, or null if the text has no words.

    It holds the square roots of the ``BYTE_CLASSES`` and ``WORD_FEATURES`` values, then the word log-ratio features.
    """

    def featurize(
        text: bytes, codes: np.ndarray, counts: np.ndarray, buckets: np.ndarray
    ) -> np.ndarray | None:
        if not len(codes):
            return None
        byte_fracs = (
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            @ _BYTE_CLASS_MASKS
            / len(text)
        )
        word_fracs = np.array(
            [len(counts), counts.max(), np.count_nonzero(codes[1:] == codes[:-1])]
        ) / len(codes)
        lines = text.split(b"\n")
        sqrt_features = np.sqrt(
            [
                *byte_fracs,
                *word_fracs,
                1 - len(set(lines)) / len(lines),
                len(codes) ** -0.5,
            ]
        )
        return np.append(sqrt_features, word_ratios.of(buckets)).astype(np.float32)

    return [
        [
            featurize(text, *stats)
            for text, stats in zip(
                texts.cast(pa.binary()).to_pylist(), iter_word_buckets(texts)
            )
        ]
    ]


def _fit_logistic_weights(inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit L2-regularized logistic regression weights with Newton's method.

    Each step is halved until it no longer increases the loss, because the classes may be separable.
    """

    def loss(weights: np.ndarray) -> float:
        logits = inputs @ weights
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + L2_PENALTY * weights @ weights / 2

    weights, step = np.zeros(inputs.shape[1]), np.ones(1)
    while np.abs(step).max() > 1e-6:
        probs = (1 + np.tanh(inputs @ weights / 2)) / 2
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + L2_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, inputs.T @ (targets - probs) - L2_PENALTY * weights
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights = weights + step
    return weights


def _log_odds(prob: Column) -> Column:
    clipped = least(greatest(prob, lit(MIN_PRIOR)), lit(1 - MIN_PRIOR))
    return log(clipped / (1 - clipped))


def _sigmoid(log_odds: Column) -> Column:
    return (1 + tanh(log_odds / 2)) / 2


def _seeded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return the ``max_rows`` rows with the smallest hashes, sorting at most about twice that many."""
    hashed = stored(df.select(pmod(xxhash64("*"), lit(1 << 40)).alias("draw"), "*"))
    candidates = hashed.filter(col("draw") / (1 << 40) * hashed.count() < 2 * max_rows)
    return candidates.orderBy(*hashed.columns).limit(max_rows).drop("draw")


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``target`` for a sample of the labelled ids, without shuffling other texts."""
    targets = (
        labels.filter("quality in (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("target"))
    )
    sampled = _seeded_sample(
        docs.select("doc_id").distinct().join(targets, "doc_id"), max_rows
    )
    return stored(
        docs.select("doc_id", sanitized_text()).join(
            materialize_lookup_table(sampled), "doc_id"
        )
    )


def _fit_featurizer(examples: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Fit word log ratios on ``examples`` and return a transform that replaces ``text`` with ``features``."""
    word_ratios = examples.sparkSession.sparkContext.broadcast(
        WordLogRatios.fit(examples)
    )
    return lambda df: map_texts(
        df,
        lambda texts: text_features(texts, word_ratios.value),
        "features array<float>",
    )


def _fit_log_likelihood_ratio(
    featurized: DataFrame, max_rows: int
) -> tuple[Column, float]:
    """Fit the good-to-bad log-likelihood ratio. Return it as an expression on ``features``, with the base rate."""
    sample = _seeded_sample(
        featurized.filter("features is not null").distinct(), max_rows
    ).toArrow()
    targets = sample["target"].to_numpy()
    if len(set(targets)) < 2:
        return when(col("features").isNotNull(), 0.0), 1 - MIN_PRIOR
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(targets), -1)
        .astype(float)
    )
    # Floor the standard deviation so that a feature that is nearly constant in training cannot dominate in scoring.
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 0.02)
    *weights, bias = _fit_logistic_weights(
        np.column_stack([(features - mean) / std, np.ones(len(targets))]), targets
    )
    coefs = weights / std
    base_rate = float(targets.mean())
    margin = sum(col("features")[i] * coef for i, coef in enumerate(coefs.tolist()))
    return margin + float(bias - coefs @ mean) - _log_odds(lit(base_rate)), base_rate


def _estimate_prior_weights(path_stats: DataFrame) -> tuple[float, float, float]:
    """Return the corpus mean and the path and host prior weights, as document pseudo-counts.

    Each weight is the within-path variance divided by the variance at that level, estimated by nested ANOVA.
    """
    host_stats = path_stats.groupBy("host").agg(
        *[F.sum(name).alias(name) for name in ("n", "total", "squares")],
        count("*").alias("n_paths"),
        expr("sum(total * total / n) as by_path"),
        expr("sum(n * n) as path_sizes"),
    )
    terms = [
        "n",
        "total",
        "squares",
        "n_paths",
        "by_path",
        "path_sizes",
        "1",
        "total * total / n",
        "path_sizes / n",
    ]
    row = host_stats.selectExpr(
        *[f"coalesce(sum({term}), 0)" for term in (*terms, "n * n")]
    ).first()
    (
        n,
        total,
        squares,
        n_paths,
        by_path,
        path_sizes,
        n_hosts,
        by_host,
        path_sizes_in_host,
        host_sizes,
    ) = row
    if not n:
        return 0.5, MAX_PRIOR_WEIGHT, MAX_PRIOR_WEIGHT

    def variance(sum_squares: float, dof: float) -> float:
        return max(sum_squares, 0) / dof if dof > 0.5 else 0

    within_var = variance(squares - by_path, n - n_paths)
    path_var = variance(
        by_path - by_host - (n_paths - n_hosts) * within_var, n - path_sizes_in_host
    )
    explained = (n_hosts - 1) * within_var + (
        path_sizes_in_host - path_sizes / n
    ) * path_var
    host_var = variance(by_host - total * total / n - explained, n - host_sizes / n)
    weights = [
        within_var / between_var if between_var else MAX_PRIOR_WEIGHT
        for between_var in (path_var, host_var)
    ]
    return total / n, *np.clip(weights, MIN_PRIOR_WEIGHT, MAX_PRIOR_WEIGHT).tolist()


def with_site_priors(scored: DataFrame) -> DataFrame:
    """Add ``host_quality``, ``path_quality`` and ``prior`` to rows with ``host``, ``path`` and ``text_quality``.

    The first two are posterior means. ``prior`` is the path's leave-one-out posterior mean, which avoids counting the
    row twice. Only per-path aggregates are shuffled, and they exclude rows with a null ``text_quality``. The three
    columns replace any of the same name, and are null where the host or path is null.
    """
    path_stats = stored(
        scored.filter("text_quality is not null")
        .groupBy("host", "path")
        .agg(
            count("*").cast("double").alias("n"),
            F.sum("text_quality").alias("total"),
            F.sum(col("text_quality") ** 2).alias("squares"),
        )
    )
    mean, path_weight, host_weight = _estimate_prior_weights(path_stats)
    # However large a path is, its effective sample size in the host estimate is at most path_weight.
    discount = path_weight / (col("n") + path_weight)
    path_stats = path_stats.withColumns(
        {"say": col("n") * discount, "said": col("total") * discount}
    )
    host_stats = path_stats.groupBy("host").agg(
        (F.sum("say") + host_weight).alias("host_say"),
        (F.sum("said") + host_weight * mean).alias("host_said"),
    )
    prior_mean = expr("(host_said - said) / (host_say - say)")
    # The prior from the rest of the host has two sources of uncertainty: between-path variance and estimation error.
    prior_weight = 1 / (1 / path_weight + 1 / expr("host_say - say"))
    site_stats = path_stats.join(materialize_lookup_table(host_stats), "host").select(
        "host",
        "path",
        expr("host_said / host_say as host_quality"),
        (col("n") + prior_weight).alias("path_say"),
        (col("total") + prior_weight * prior_mean).alias("path_said"),
    )
    new_columns = {
        "host_quality": col("host_quality"),
        "path_quality": expr("path_said / path_say"),
        "prior": expr("(path_said - row.text_quality) / (path_say - 1)"),
    }
    rows = scored.select(pack_row(scored), "host", "path")
    return unpack_row(
        rows.join(materialize_lookup_table(site_stats), ["host", "path"], "left"),
        new_columns,
    )


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` and ``path`` (the URL's top-level directory) to a DataFrame with a ``url`` column.

    Both are empty for a null or malformed URL, and replace any columns of the same name. No rows are dropped.
    """
    top_level_dir = regexp_extract(url_path(col("url")), "^/([^/]*/)?", 0)
    return pages.withColumns({"host": url_host(col("url")), "path": top_level_dir})


@dataclass(frozen=True)
class QualityClassifier:
    """Scores DataFrames with ``doc_id``, ``text`` and the columns named by ``host`` and ``path``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad) for some documents. The text model is fitted on a seeded
    sample of at most ``max_fit_rows`` of them; the site statistics cover all documents. Set ``labelled_docs`` if the
    labels refer to a different DataFrame from the one being scored.

    A text without words scores 0. A null host or path is treated as empty. Null ids are scored but match no label.
    Labels other than 0 and 1 are ignored, and multiple labels for an id are averaged. Unless the labels contain both
    classes, no classifier is fitted and every text with words is kept. Duplicate rows get equal scores, a score equal
    to ``threshold`` is kept, other columns are ignored, and empty input gives an empty result.
    """

    labels: DataFrame
    host: str = "host"
    path: str = "path"
    threshold: float = 0.5
    max_fit_rows: int = 100_000
    labelled_docs: DataFrame | None = None

    def _key(self) -> Column:
        return content_key(self.host, self.path, "text")

    def _scored(self, docs: DataFrame) -> DataFrame:
        host, path = (
            coalesce(col(name).cast("string"), lit(""))
            for name in (self.host, self.path)
        )
        texts = docs.select(
            self._key(), host.alias("host"), path.alias("path"), sanitized_text()
        )
        examples = _sample_labelled_texts(
            self.labelled_docs or docs, self.labels, self.max_fit_rows
        )
        featurize = _fit_featurizer(examples)
        log_likelihood_ratio, base_rate = _fit_log_likelihood_ratio(
            featurize(examples), self.max_fit_rows
        )
        scored = stored(featurize(texts)).select(
            "key", "host", "path", log_likelihood_ratio.alias("evidence")
        )
        scored = scored.withColumn(
            "text_quality", _sigmoid(col("evidence") + _log_odds(lit(base_rate)))
        )
        quality = coalesce(
            _sigmoid(col("evidence") + _log_odds(col("prior"))), lit(0.0)
        )
        return with_site_priors(scored).withColumns(
            {"quality": quality, "keep": quality >= self.threshold}
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``quality`` (probability of being good), ``keep``, and the text, path and host scores."""
        level_columns = "text_quality", "path_quality", "host_quality"
        return self._scored(docs).select(
            "key.doc_id", "quality", "keep", *level_columns
        )

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` that score at or above the threshold, preserving all columns."""
        return exclude_keys(
            docs, self._key(), self._scored(docs).filter("not keep").select("key")
        )
