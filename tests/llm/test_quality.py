import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh3_64_intdigest

from tabwright.llm import jobs
from tabwright.llm.quality import (
    QualityClassifier,
    with_site_priors,
    with_host_and_path,
)
from tabwright.llm.tables import DOCUMENTS, LABELS, PAGES
from tabwright.llm.word_evidence import (
    N_BUCKETS,
    N_FOLDS,
    WordLogRatios,
    iter_word_buckets,
)
from tabwright.runtime import create_local_df
from tabwright.sources.tables import read_table
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_words


def test_holdout_accuracy_with_capped_training_rows(spark, medium_tables):
    labels = read_table(spark, medium_tables, LABELS)
    classifier = QualityClassifier(
        labels.where("doc_id % 3 > 0"), host="source", path="lang", max_fit_rows=200
    )
    scores = classifier.score(read_table(spark, medium_tables, DOCUMENTS)).drop(
        "quality"
    )
    holdout = scores.join(labels.where("doc_id % 3 = 0"), "doc_id").toPandas()
    assert holdout.keep[holdout.quality == 1].mean() >= 0.98
    assert holdout.keep[holdout.quality == 0].mean() <= 0.1


def test_sparse_sites_shrink_toward_host_mean_and_sparse_hosts_toward_global_mean(
    spark,
):
    rng, rows = np.random.default_rng(0), []
    for host_idx, host_rate in enumerate(np.linspace(0.15, 0.85, 12)):
        for path_idx, rate in enumerate(host_rate + np.linspace(-0.1, 0.1, 5)):
            rows += [
                (f"http://h{host_idx}.test/p{path_idx}/{i}", float(rng.random() < rate))
                for i in range(200)
            ]
    singletons = [
        ("http://h0.test/new/1", 1.0),
        ("http://h11.test/new/1", 1.0),
        ("http://new.test/", 1.0),
        (None, 0.0),
    ]
    pages = with_host_and_path(
        create_local_df(spark, rows + singletons, "url string, text_quality double")
    )
    pages = pages.selectExpr(
        "*",
        *[
            f"'extra' as {name}"
            for name in ("host_quality", "path_say", "prior", "row")
        ],
    )
    priors = with_site_priors(pages).toPandas().fillna("").set_index("url")

    bad_host_prior, good_host_prior, new_host_prior, null_url_prior = priors.prior[
        [url or "" for url, _ in singletons]
    ]
    assert bad_host_prior < 0.25 and good_host_prior > 0.75
    assert (
        new_host_prior
        == pytest.approx(priors.text_quality.mean())
        == pytest.approx(null_url_prior)
    )
    assert priors.path_quality["http://h0.test/new/1"] < 0.3
    large_site = priors[(priors.host == "h5.test") & (priors.path == "/p4/")]
    site_mean = large_site.text_quality.mean()
    host_quality = large_site.host_quality.iloc[0]
    posterior = large_site.path_quality.iloc[0]
    assert abs(posterior - site_mean) < 0.3 * abs(host_quality - site_mean)


def test_priors_match_leave_one_out_regression(spark):
    rng, rows = np.random.default_rng(1), []
    for host in "abcdef":
        host_mean = rng.normal(0.5, 0.1)
        for path, path_mean in enumerate(
            rng.normal(host_mean, 0.1, rng.integers(1, 6))
        ):
            rows += [
                (host, f"/{path}/", value)
                for value in rng.normal(path_mean, 0.2, rng.integers(1, 14))
            ]
    hosts, paths, values = map(np.array, zip(*rows))
    same_row = np.eye(len(rows))
    same_host = hosts[:, None] == hosts
    levels = same_row, same_host & (paths[:, None] == paths), same_host

    # Method of moments: estimate the three variances by equating each level's sum of squares to its expectation.
    quadratic_forms = [mask / mask.sum(axis=1) - 1 / len(rows) for mask in levels]
    coefficients = [
        [np.trace(form @ mask) for mask in levels] for form in quadratic_forms
    ]
    residual_var, path_var, host_var = np.linalg.solve(
        coefficients, [values @ form @ values for form in quadratic_forms]
    )
    site_cov = path_var * levels[1] + host_var * same_host

    def predict(covariances, observed):
        observed_cov = (site_cov + residual_var * same_row)[observed][:, observed]
        return values.mean() + covariances[observed] @ np.linalg.solve(
            observed_cov, values[observed] - values.mean()
        )

    df = create_local_df(spark, rows, "host string, path string, text_quality double")
    actual = with_site_priors(df).toPandas().set_index("text_quality").loc[values]
    all_rows = slice(None)
    assert list(actual.prior) == pytest.approx(
        [predict(row, held_out == 0) for row, held_out in zip(site_cov, same_row)]
    )
    assert list(actual.path_quality) == pytest.approx(
        [predict(row, all_rows) for row in site_cov]
    )
    assert list(actual.host_quality) == pytest.approx(
        [predict(host_var * row, all_rows) for row in same_host]
    )


def test_word_log_ratios_match_out_of_fold_reference(spark):
    targets = {
        generate_text(i, 5 + i, vocabulary=60 + 40 * (i % 2)): float(i % 2)
        for i in range(40)
    }

    def reference_log_ratio(text):
        bad, good = counts = Counter(), Counter()
        for other_text, target in targets.items():
            if (
                xxh3_64_intdigest(other_text.encode()) % N_FOLDS
                != xxh3_64_intdigest(text.encode()) % N_FOLDS
            ):
                counts[int(target)].update(
                    {
                        xxh3_64_intdigest(word) % N_BUCKETS
                        for word in other_text.encode().split()
                    }
                )
        prior = (good.total() + 1) / (good.total() + bad.total() + 2)
        buckets = [
            xxh3_64_intdigest(word) % N_BUCKETS for word in set(text.encode().split())
        ]
        odds = [
            (good[bucket] + 2 * prior) / (bad[bucket] + 2 * (1 - prior))
            for bucket in buckets
        ]
        return np.mean(np.log(odds)) - math.log(prior / (1 - prior))

    examples = create_local_df(
        spark,
        [*targets.items(), *list(targets.items())[:5]],
        "text string, target double",
    )
    log_ratios = WordLogRatios.fit(examples)
    texts = [*targets, "never seen"]
    actual = [
        log_ratios.of(indices) for _, _, indices in iter_word_buckets(pa.array(texts))
    ]
    assert actual == pytest.approx(list(map(reference_log_ratio, texts)), abs=1e-5)


def test_classifier_separates_texts_by_vocabulary_alone(spark):
    # The synthetic low-quality texts differ from the good texts only in vocabulary.
    rows = [
        (i, generate_text(i, 60, vocabulary=400).replace("w", "vw"[i % 2]))
        for i in range(200)
    ]
    labels = create_local_df(
        spark, [(i, i % 2) for i in range(100)], "doc_id bigint, quality int"
    )
    filtered_df = QualityClassifier(labels, host="source", path="size").keep_good(
        documents(spark, rows)
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(1, 200, 2))


def test_site_prior_resolves_ambiguous_text(spark):
    # The uppercase texts are synthetic low-quality examples. One text is labelled good and bad equally often.
    good = [generate_text(i, 80) for i in range(60)]
    bad = [generate_text(i, 80).upper().replace(" ", "!! ") for i in range(60)]
    ambiguous_text = good[0][:230] + bad[0][:310]
    rows = [(i, text, f"good{i % 3}") for i, text in enumerate(good)]
    rows += [(i, text, f"junk{i % 3}") for i, text in enumerate(bad, 100)]
    rows += [(i, ambiguous_text, f"good{i % 3}") for i in range(60, 75)]
    rows += [(i, ambiguous_text, f"junk{i % 3}") for i in range(160, 175)]
    labels = create_local_df(
        spark,
        [(doc_id, int(doc_id < 100)) for doc_id, *_ in rows],
        "doc_id bigint, quality int",
    )
    filtered_df = QualityClassifier(labels, host="source", path="size").keep_good(
        documents(spark, rows)
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(75))


def test_single_class_labels_drop_only_texts_without_words(spark):
    labels = create_local_df(
        spark,
        [(4, 0), (4, 0), (5, None), (6, 7), (None, 1)],
        "doc_id bigint, quality int",
    )
    classifier = QualityClassifier(labels, host="source", path="source")
    docs = documents(spark, EDGE_CASE_TEXTS)
    assert_same_rows(
        classifier.keep_good(docs).collect(),
        [row for row in docs.collect() if split_words(row.text)],
    )
    assert classifier.score(docs.limit(0)).collect() == []


def test_job_scores_every_document(spark, small_tables):
    scores = jobs.quality_scores(spark, small_tables).toPandas()
    assert (
        sorted(scores.doc_id) == list(range(200)) and scores.quality.between(0, 1).all()
    )
    assert 0.75 < scores.keep.mean() < 0.95


def test_page_scores_are_grouped_by_url_host_and_path(spark, small_tables):
    scores = (
        jobs.page_quality_scores(spark, small_tables).toPandas().set_index("page_id")
    )
    pages = (
        with_host_and_path(read_table(spark, small_tables, PAGES))
        .toPandas()
        .set_index("page_id")
    )
    assert (
        sorted(scores.index) == sorted(pages.index)
        and scores.quality.between(0, 1).all()
    )
    assert scores.host_quality.groupby(pages.host).nunique().max() == 1
    assert scores.path_quality.groupby([pages.host, pages.path]).nunique().max() == 1
