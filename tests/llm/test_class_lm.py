"""Test exchange clustering and scoring against brute force, and evaluate the model on held-out documents."""

import math
import random
from collections import Counter
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterlake.llm.class_lm import score_documents
from rosterlake.llm.columns import or_empty
from rosterlake.llm.exchange import (
    count_class_bigrams,
    run_exchange_clustering,
    neighbour_gains,
)
from rosterlake.llm.word_classes import ClusteringConfig, cluster_words
from rosterlake.storage.scratch import SHARED_FOLDER_SETTING
from tests.compare import assert_same_rows
from tests.llm.prose import split_lowercase_words, generate_prose
from tests.scale import configured

SMALL_CLUSTERING = ClusteringConfig(classes=4, core_words=40)
END_TOKEN = "\n"


@pytest.fixture(scope="module")
def two_languages():
    rng = random.Random(14)
    return [
        (doc_id, generate_prose(rng, 150, "de" if doc_id % 3 else "en"))
        for doc_id in range(600)
    ]


def holdout_condition() -> Column:
    return F.col("doc_id") % 10 == 0


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and doc_id % 10 == 0


def log_likelihood(bigrams: np.ndarray, classes: np.ndarray) -> float:
    pairs = count_class_bigrams(bigrams, classes, classes.max() + 1)
    joint, first, second = (
        sum(n * math.log(n) for n in counts.flat if n)
        for counts in (pairs, *map(pairs.sum, (0, 1)))
    )
    return joint - first - second


def reference_scores(rows: list, word_to_class: dict) -> list[tuple]:
    tokenized = [
        (doc_id, [*split_lowercase_words(text), END_TOKEN]) for doc_id, text in rows
    ]
    train_tokens = [
        END_TOKEN,
        *(
            token
            for doc_id, tokens in tokenized
            if not is_held_out(doc_id)
            for token in tokens
        ),
    ]
    counts, word_to_class = Counter(train_tokens[1:]), word_to_class | {
        END_TOKEN: END_TOKEN
    }
    class_bigrams = Counter(pairwise(map(word_to_class.get, train_tokens)))
    class_counts = Counter(map(word_to_class.get, train_tokens[1:]))
    class_sizes = Counter(word_to_class.values())
    total = counts.total()
    oov_prob = (sum(count == 1 for count in counts.values()) + 1) / (total + 2)

    def token_probability(prev_token: str, token: str) -> float:
        if token not in counts:
            return oov_prob
        prev_class = word_to_class.get(prev_token)
        curr_class = word_to_class[token]
        transition = (
            class_bigrams[prev_class, curr_class]
            + 6 * (class_counts[curr_class] + (curr_class == END_TOKEN)) / (total + 1)
        ) / (class_counts[prev_class] + 6)
        return (
            (1 - oov_prob)
            * transition
            * (counts[token] - 0.5)
            / (class_counts[curr_class] - 0.5 * class_sizes[curr_class])
        )

    for prev_token in (END_TOKEN, "the", "never seen"):
        assert sum(
            token_probability(prev_token, token) for token in [*counts, "never seen"]
        ) == pytest.approx(1)
    return [
        (
            *(
                doc_id,
                is_held_out(doc_id),
                len(tokens),
                sum(token in counts for token in tokens),
                total,
            ),
            sum(
                math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
                for token in tokens
            ),
            sum(
                math.log10(token_probability(*pair))
                for pair in pairwise([END_TOKEN, *tokens])
            ),
        )
        for doc_id, tokens in tokenized
    ]


def test_exchange_clustering_reaches_local_optimum():
    bigrams = (
        np.random.default_rng(2)
        .poisson(np.random.default_rng(3).exponential(4, (14, 14)))
        .astype(float)
    )
    classes = run_exchange_clustering(bigrams, word_count=12, class_count=3, sweeps=100)
    assert classes[12:].tolist() == [3, 4]
    for word_id, target_class in product(range(12), range(3)):
        reassigned = np.where(np.arange(14) == word_id, target_class, classes)
        assert (
            log_likelihood(bigrams, reassigned)
            <= log_likelihood(bigrams, classes) + 1e-5
        )


def test_scores_match_brute_force_with_small_broadcast_vocabulary(
    spark, documents, two_languages, odd_rows
):
    rows = two_languages[:100] + odd_rows
    docs_df = documents(rows)
    train_df = docs_df.filter(~holdout_condition().eqNullSafe(True)).select(
        or_empty("text")
    )
    word_to_class = {
        row.word: row.word_class
        for row in cluster_words(train_df, SMALL_CLUSTERING).collect()
    }
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 17}):
        actual = (
            score_documents(
                docs_df, holdout_condition(), SMALL_CLUSTERING, broadcast_words=50
            )
            .drop("perplexity")
            .collect()
        )
    assert_same_rows(actual, reference_scores(rows, word_to_class))


def test_model_beats_unigram_baseline_and_is_sensitive_to_word_order(
    documents, two_languages
):
    rng = random.Random(15)
    shuffled = [
        (1000 + doc_id, " ".join(rng.sample(text.split(), 150)))
        for doc_id, text in two_languages[::10]
    ]
    scored_df = score_documents(
        documents(two_languages + shuffled), holdout_condition()
    )
    scores = {row.doc_id: row for row in scored_df.collect()}
    held_out = [scores[doc_id] for doc_id in range(0, 600, 10)]
    gains = [(row.score - row.base_score) / row.n_tokens for row in held_out]
    # Identifying the language gains log10(3) per token for "en" and log10(1.5) for "de", or 0.28 on average.
    assert min(gains) > 0 and np.mean(gains) > 0.25
    assert (
        np.mean([row.score > scores[1000 + row.doc_id].score + 1 for row in held_out])
        > 0.9
    )


def test_words_without_core_neighbours_cluster_by_language(frame, two_languages):
    rows_by_lang = {"en": two_languages[::3], "de": two_languages[1::3]}
    texts = [text for _, text in two_languages]
    counts = {
        lang: Counter(split_lowercase_words(" ".join(text for _, text in rows)))
        for lang, rows in rows_by_lang.items()
    }
    for lang, word_counts in counts.items():
        rare_words = [word for word, _ in word_counts.most_common()[100:121]]
        texts += [
            f"{left} {lang}{i} {right}"
            for i, (left, right) in enumerate(pairwise(rare_words))
        ]
    assignments = cluster_words(
        frame("text string", *zip(texts)), SMALL_CLUSTERING
    ).collect()
    word_to_class = {row.word: row.word_class for row in assignments}
    en_classes, de_classes = (
        {word_to_class[f"{lang}{i}"] for i in range(20)} for lang in rows_by_lang
    )
    assert en_classes.isdisjoint(
        word_to_class[word] for word, _ in counts["de"].most_common(200)
    )
    assert de_classes.isdisjoint(
        word_to_class[word] for word, _ in counts["en"].most_common(200)
    )


def test_clustering_converges_on_full_vocabulary_bigrams(
    frame, two_languages, monkeypatch
):
    monkeypatch.setattr("rosterlake.llm.word_graph.BLOCK_TOKENS", 1000)
    texts = [text for _, text in two_languages[:40]]
    assignments = cluster_words(
        frame("text string", *zip(texts)), SMALL_CLUSTERING
    ).collect()
    word_to_id = {
        word: i
        for i, word in enumerate([*(row.word for row in assignments), END_TOKEN])
    }
    ids = [
        word_to_id[END_TOKEN],
        *(
            word_to_id[token]
            for text in texts
            for token in [*split_lowercase_words(text), END_TOKEN]
        ),
    ]
    bigrams = np.zeros((len(word_to_id), len(word_to_id)))
    classes = np.array([*(row.word_class for row in assignments), SMALL_CLUSTERING.end])
    np.add.at(bigrams, (ids[:-1], ids[1:]), 1)
    assert [row["count"] for row in assignments] == bigrams.sum(axis=1)[:-1].tolist()
    one_hot = np.eye(SMALL_CLUSTERING.size)[classes]
    gains = neighbour_gains(
        count_class_bigrams(bigrams, classes, SMALL_CLUSTERING.size),
        SMALL_CLUSTERING.classes,
    )
    next_classes = np.r_[
        (np.hstack([bigrams.T @ one_hot, bigrams @ one_hot]) @ gains).argmax(axis=1)[
            :-1
        ],
        SMALL_CLUSTERING.end,
    ]
    assert log_likelihood(bigrams, next_classes) - log_likelihood(
        bigrams, classes
    ) < 1e-3 * len(ids)


def test_clustering_is_independent_of_broadcast_vocabulary_size(
    documents, two_languages, odd_rows, monkeypatch
):
    monkeypatch.setattr("rosterlake.llm.word_graph.BLOCK_TOKENS", 5000)
    texts_df = documents(two_languages[:40] + odd_rows).select(or_empty("text"))
    joined, mixed, broadcast = (
        sorted(cluster_words(texts_df, SMALL_CLUSTERING, limit).collect())
        for limit in (0, 200, 10**6)
    )
    assert joined == mixed == broadcast


def test_clustering_retains_single_copy_of_bigrams(spark, frame, two_languages):
    shared_dir = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    paths_before = set(shared_dir.iterdir())
    cluster_words(
        frame("doc_id long, text string", *two_languages[:40]), SMALL_CLUSTERING
    )
    paths_after = set(shared_dir.iterdir())
    assert paths_before <= paths_after
    assert (
        sum(
            "edges" in pq.read_table(path).column_names
            for path in paths_after - paths_before
        )
        == 1
    )


def test_scoring_handles_empty_training_set(documents):
    assert score_documents(documents([]), holdout_condition()).collect() == []
    (row,) = score_documents(
        documents([(10, "two words")]), holdout_condition()
    ).collect()
    assert row == pytest.approx((10, True, 3, 0, 0, 0, 3 * math.log10(0.5), 2))
