import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from tabwright.llm import jobs, key_filter
from tabwright.llm.language_model import END_TOKEN, SuffixTreeModel, hash_words
from tabwright.llm.suffix_tree import sequence_keys
from tabwright.llm.tables import DOCUMENTS
from tests.helpers import assert_same_rows, read_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, split_lowercase_words


def reference_unigram_scores(rows, training_texts):
    counts = Counter(
        token
        for text in training_texts
        for token in [*split_lowercase_words(text), END_TOKEN]
    )
    total = counts.total() + len(counts) + 1
    for doc_id, text in rows:
        freqs = [counts[token] for token in [*split_lowercase_words(text), END_TOKEN]]
        yield doc_id, len(freqs), sum(map(bool, freqs)), sum(
            math.log10((freq + 1) / total) for freq in freqs
        )


def generate_markov_text(seed):
    """Generate independent words, except that 'a x' is always followed by 'p' and 'b x' by 'q'."""
    rng = random.Random(seed)
    return " ".join(
        rng.choices(
            ["a x p", "b x q", "c", "d", "e", f"rare{seed}"],
            [9, 9, 30, 30, 30, 1],
            k=60,
        )
    )


@pytest.fixture(scope="module")
def model(spark):
    return SuffixTreeModel.fit(
        documents(spark, [(i, generate_markov_text(i)) for i in range(300)])
    )


def get_ngram_key(words):
    keys = hash_words(words)
    while len(keys) > 1:
        keys = sequence_keys(keys[:-1], keys[1:])
    return keys.item()


@cache
def collected(table, key, value):
    return dict(table.select(key, value).collect())


def get_next_token_probabilities(model, history):
    """Return each frequent word's probability given ``history``, with the remaining probability mass keyed by None."""
    counts = collected(model.tree.words, "key", "n")
    unigram_probs = collected(model.tree.words, "key", "chance")
    tokens = [*"abcdepqx", END_TOKEN, *(f"rare{i}" for i in range(300))]
    frequent = {
        word: unigram_probs[key]
        for word, key in zip(tokens, hash_words(tokens))
        if counts.get(key, 0) >= 4
    }

    def get_lift(token):
        log_lift, context = 0, [END_TOKEN, *history]
        for depth, level in enumerate(model.tree.levels[: len(context)], 1):
            backoff_lift = collected(level.contexts, "context", "other_lift").get(
                get_ngram_key(context[-depth:])
            )
            if backoff_lift is not None:
                log_lift += collected(level.sequences, "key", "lift").get(
                    get_ngram_key([*context[-depth:], token]), backoff_lift
                )
        return 10**log_lift

    probs = {word: prob * get_lift(word) for word, prob in frequent.items()}
    return probs | {None: (1 - sum(frequent.values())) * get_lift("unseen")}


def reference_tree_scores(texts, training_texts):
    """Score each text token by token from raw n-gram counts, using the default model settings."""

    def extract_ngrams(text):
        tokens = (END_TOKEN, *split_lowercase_words(text), END_TOKEN)
        return [tokens[max(end - 4, 0) : end] for end in range(2, len(tokens) + 1)]

    counts = Counter(
        ngram[i:]
        for text in training_texts
        for ngram in extract_ngrams(text)
        for i in range(len(ngram))
    )
    total = sum(n + 1 for ngram, n in counts.items() if len(ngram) == 1) + 1
    frequent_ngrams = defaultdict(list)
    for ngram, n in counts.items():
        if len(ngram) > 1 and n >= 4:
            frequent_ngrams[ngram[:-1]].append(ngram)

    @cache
    def backoff_weight(context):
        return (1 - sum(map(prob, frequent_ngrams[context]))) / (
            1 - sum(prob(ngram[1:]) for ngram in frequent_ngrams[context])
        )

    def prob(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 1) / total
        if counts[ngram] < 4:
            return backoff_weight(ngram[:-1]) * prob(ngram[1:])
        return (counts[ngram] - 1 + 10 * prob(ngram[1:])) / (counts[ngram[:-1]] + 10)

    def gain(context, ngrams):
        frequent_gain = sum(
            counts[ngram] * math.log10(prob(ngram) / prob(ngram[1:]))
            for ngram in ngrams
        )
        return (
            frequent_gain
            + (counts[context] - sum(map(counts.get, ngrams)))
            * math.log10(backoff_weight(context))
        ) / len(ngrams)

    retained = {
        context[i:]
        for context, ngrams in frequent_ngrams.items()
        if gain(context, ngrams) >= 1
        for i in range(len(context))
    }

    def trim_to_retained_context(ngram):
        return (
            ngram
            if len(ngram) == 1 or ngram[:-1] in retained
            else trim_to_retained_context(ngram[1:])
        )

    return [
        sum(
            math.log10(prob(trim_to_retained_context(ngram)))
            for ngram in extract_ngrams(text)
        )
        for text in texts
    ]


@pytest.mark.parametrize(
    "history", ["", "c", "x", "a x", "c b x", "p p p", "d c a x p"]
)
def test_every_state_has_a_smoothed_distribution(model, history):
    probs = get_next_token_probabilities(model, history.split())
    assert sum(probs.values()) == pytest.approx(1) and min(probs.values()) > 0


def test_long_contexts_are_retained_only_when_informative(model):
    assert get_next_token_probabilities(model, ["c", "a", "x"])["p"] > 0.98
    assert get_next_token_probabilities(model, ["c", "b", "x"])["p"] < 0.01
    assert get_next_token_probabilities(model, ["c", "x"])["p"] == pytest.approx(
        0.5, abs=0.05
    )
    assert (
        2
        <= model.tree.levels[1].contexts.count()
        < model.tree.levels[0].sequences.count() / 3
    )


def test_context_seen_four_times_is_retained_in_large_corpus(spark):
    filler_df = spark.range(0, 4200, 1, 4).selectExpr("repeat('a ', 1000) as text")
    phrase_df = documents(spark, [(i, "u v w z") for i in range(4)])
    model = SuffixTreeModel.fit(filler_df.union(phrase_df.select("text")))
    scores = model.score(phrase_df).first()
    assert model.n_tokens > 4_000_000 and scores.score > scores.base_score + 15


@pytest.mark.parametrize(
    "head_size, max_cells", [(1_000_000, key_filter.MAX_CELLS), (500, 256), (0, 1)]
)
def test_scores_match_reference_regardless_of_broadcast_size(
    spark, small_tables, monkeypatch, head_size, max_cells
):
    monkeypatch.setattr(key_filter, "MAX_CELLS", max_cells)
    texts = [None, "", "a"] * 5 + [
        row["text"] for row in read_rows(small_tables, DOCUMENTS)
    ]
    model = SuffixTreeModel.fit(documents(spark, list(enumerate(texts[:-30]))))
    scores = sorted(
        model.score(documents(spark, list(enumerate(texts))), head_size).collect()
    )
    assert model.weights.count() > 500 and model.tree.levels[2].contexts.count() > 0
    assert_same_rows(
        [row[:4] for row in scores],
        reference_unigram_scores(enumerate(texts), texts[:-30]),
    )
    assert [row.score for row in scores] == pytest.approx(
        reference_tree_scores(texts, texts[:-30]), rel=1e-9
    )


def test_score_is_sum_of_next_token_log_probabilities(spark, model):
    words = "c a x p b x q e".split()
    probs = [
        get_next_token_probabilities(model, words[:i])[token]
        for i, token in enumerate([*words, END_TOKEN])
    ]
    scores = model.score(
        documents(spark, [(1, "a x"), (2, " ".join(words).upper())]).coalesce(1)
    ).collect()
    assert max(scores).score == pytest.approx(np.log10(probs).sum())


@pytest.mark.parametrize("training", [EDGE_CASE_TEXTS[::2], []], ids=["odd", "empty"])
def test_counts_and_base_scores_on_edge_cases(spark, training):
    model = SuffixTreeModel.fit(documents(spark, training))
    scores = model.score(documents(spark, EDGE_CASE_TEXTS)).collect()
    assert_same_rows(
        [row[:4] for row in scores],
        reference_unigram_scores(EDGE_CASE_TEXTS, [text for _, text in training]),
    )
    assert all(-math.inf < row.score <= 0 for row in scores)
    assert model.score(documents(spark, [])).collect() == []


def test_job_outperforms_unigram_baseline_on_held_out_documents(spark, medium_tables):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(medium_tables, DOCUMENTS)]
    training_texts = [
        text for doc_id, text in rows if zlib.crc32(str(doc_id).encode()) % 7 != 2
    ]
    scores = jobs.language_model_scores(spark, medium_tables).toPandas()
    unigram_rows = scores[["doc_id", "n_tokens", "n_known", "base_score"]].itertuples(
        index=False
    )
    assert_same_rows(unigram_rows, reference_unigram_scores(rows, training_texts))
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert (scores.score > scores.base_score)[scores.held_out].mean() > 0.85
