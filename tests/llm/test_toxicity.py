"""The toxic terms in these tests are made-up words injected into synthetic text."""

import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex

from reelbook.llm import queries
from reelbook.llm.toxicity import (
    ClassifierConfig,
    attach_labels,
    score_toxicity,
    train_toxicity_model,
)
from reelbook.llm.workers import logistic
from reelbook.llm.workers.words import HASH_MULTIPLIER
from tests.comparing import get_formatted_plan, collect_sorted_rows
from tests.llm.corpora import documents, make_edge_case_rows, sort_rows, generate_prose


def count_ngrams(text):
    counts = Counter()
    for word in set(regex.findall(r"[\pL\pM\pN]+", (text or "").lower())):
        for start in range(len(word)):
            ngram_hash = 0
            for length, char in enumerate(f" {word} "[start : start + 8], start=1):
                ngram_hash = (ngram_hash + ord(char)) * int(HASH_MULTIPLIER) % 2**64
                ngram_hash ^= ngram_hash >> 32
                counts[ngram_hash >> 42] += length >= 3
    return counts


def generate_text_for_label(seed, is_toxic, suffixes=("", "ish", "ed")):
    rng = Random(seed)
    toxic_words = [
        rng.choice(["Zork", "blërg"]) + rng.choice(suffixes) for _ in range(3)
    ]
    return " ".join([generate_prose(seed, 30), *toxic_words * is_toxic])


EXAMPLES = [
    (generate_text_for_label(i, i % 5 == 0), int(i % 5 == 0)) for i in range(150)
]
EXAMPLES += [(None, 0), ("", 1), ("zork", None), EXAMPLES[0]]


def make_labelled_df(spark, examples):
    return spark.createDataFrame(examples, "text string, toxic int").coalesce(2)


@pytest.fixture(scope="module")
def model(strained):
    return train_toxicity_model(make_labelled_df(strained, EXAMPLES))


def test_log_count_ratios_use_all_labelled_rows(strained, model):
    clean, toxic = (
        sum(
            (count_ngrams(text) for text, label in EXAMPLES if label == target_label),
            Counter(),
        )
        for target_label in (0, 1)
    )
    total_ngrams = clean.total() + toxic.total()

    def smoothed_rate(counts, ngram):
        return counts[ngram] / counts.total() + 1 / total_ngrams

    expected = [
        math.log(smoothed_rate(toxic, ngram) / smoothed_rate(clean, ngram))
        for ngram in model.grams
    ]
    assert model.ratios == pytest.approx(expected)
    assert (+count_ngrams("zork")).keys() <= set(model.grams)

    sampled = [
        train_toxicity_model(
            make_labelled_df(strained, EXAMPLES).repartition(n),
            ClassifierConfig(max_rows=10),
        )
        for n in (1, 3)
    ]
    assert sampled[0].ratios == pytest.approx(expected)
    assert (
        sampled[0].weights.tolist()
        == sampled[1].weights.tolist()
        != model.weights.tolist()
    )


def test_edge_case_scores_match_python_reference(strained, model):
    rows = make_edge_case_rows() + [
        (20, f"{generate_prose(6, 5000)} ZORK, blërged zorkish!", None)
    ]
    weights = dict(zip(model.grams, model.ratios * model.weights, strict=True))

    def score(text):
        terms = (
            weights.get(ngram, 0) * (1 + math.log(n))
            for ngram, n in (+count_ngrams(text)).items()
        )
        return 1 / (1 + math.exp(-model.bias - sum(terms)))

    expected = sort_rows((doc_id, score(text)) for doc_id, text, _ in rows)
    actual = collect_sorted_rows(score_toxicity(documents(strained, rows), model))
    assert actual == [(doc_id, pytest.approx(value)) for doc_id, value in expected]
    assert [doc_id for doc_id, value in actual if value >= 0.7] == [20]
    assert score_toxicity(documents(strained, []), model).isEmpty()


def test_generalizes_to_unseen_words_with_known_stems(strained, model):
    rows = [
        (i, generate_text_for_label(i, i % 2, ("ing", "ers", "y")), None)
        for i in range(1000, 1060)
    ]
    scores = collect_sorted_rows(score_toxicity(documents(strained, rows), model))
    assert [score >= 0.7 for _, score in scores] == [False, True] * 30


def test_logistic_fit_converges_to_zero_gradient():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(200, 6)) * (rng.random((200, 6)) < 0.5)
    labels = (dense[:, 0] + rng.normal(size=200) > 1).astype(int)
    rows, columns = dense.nonzero()
    sparse = logistic.SparseRows(
        rows.searchsorted(range(201)), columns, dense[rows, columns]
    )
    weights, bias = logistic.fit(sparse, labels, 6, penalty=2)
    probabilities = 1 / (1 + np.exp(-dense @ weights - bias))
    errors = (probabilities - labels) * 100 / np.bincount(labels)[labels]
    assert [*errors @ dense + 2 * weights, errors.sum()] == pytest.approx(
        [0] * 7, abs=0.1
    )


@pytest.mark.parametrize("examples", [[], EXAMPLES[1:5], EXAMPLES[:1]], ids=len)
def test_returns_neutral_score_when_training_data_lacks_a_class(strained, examples):
    model = train_toxicity_model(make_labelled_df(strained, examples))
    assert collect_sorted_rows(
        score_toxicity(documents(strained, [(1, "zork", None)]), model)
    ) == [(1, 0.5)]


def test_attach_labels_uses_max_label_per_document(strained):
    docs_df = documents(strained, [(i, "text", None) for i in (1, 2, 3, 4, None)])
    labels = [(1, 0), (1, 1), (2, 0), (3, None), (None, 1), (9, 1)]
    labels = strained.createDataFrame(labels, "doc_id long, toxic int")
    assert collect_sorted_rows(attach_labels(docs_df, labels)) == [
        (1, "text", 1),
        (2, "text", 0),
    ]


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels_table = pq.read_table(
        f"{sample_dir}/labels.parquet", columns=["doc_id", "toxic"]
    )
    labels = dict(collect_sorted_rows(labels_table))
    held_out = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    flipped = [toxic ^ (doc_id in held_out) for doc_id, toxic in labels.items()]
    pq.write_table(
        pa.table({"doc_id": list(labels), "toxic": flipped}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")

    result_df = queries.toxicity_scores(spark, str(tmp_path))
    rows = [row for row in result_df.collect() if row.held_out and row.doc_id in labels]
    confusion = Counter((labels[row.doc_id], row.predicted) for row in rows)
    assert {row.doc_id for row in rows} == held_out
    assert (
        confusion[1, 1] >= 3 * confusion[1, 0]
        and confusion[1, 1] >= 9 * confusion[0, 1]
    )
    assert "Exchange" not in get_formatted_plan(result_df)
