import math
from collections import Counter
from random import Random

import numpy as np
import pytest
import xxhash

from reelbook.llm import queries
from reelbook.llm.corpus import read_table
from reelbook.llm.pseudo_likelihood import (
    BROADCAST_WORDS,
    TrainingConfig,
    score_documents,
    train_masked_model,
)
from reelbook.llm.workers.window_network import (
    WindowNetwork,
    iter_rank_digits,
    build_context_windows,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import documents, make_edge_case_rows, sort_rows, split_words

NETWORK = WindowNetwork(n_words=5000, n_rows=64, reach=2, embedding=4, hidden=12)


def digits_of(rank):
    n_trailing = 0
    while rank >= 4 * 32**n_trailing:
        rank, n_trailing = rank - 4 * 32**n_trailing, n_trailing + 1
    first, *trailing = (rank // 32**power % 32 for power in range(n_trailing, -1, -1))
    return [4 * n_trailing + first, *trailing]


def reference_log_likelihood(network, weights, ranks):
    """Compute a text's pseudo-log-likelihood by looping over each word's rank digits."""
    layers = network.layers(weights.astype(float))
    n_rows = network.n_rows
    total = 0.0
    padded_ids = [0, 0, *(rank + 1 for rank in ranks), 0, 0]
    max_digits = digits_of(network.n_words - 1)
    embeddings = [
        layers.words[n % n_rows] + layers.words[n_rows + n // n_rows]
        for n in padded_ids
    ]
    for i, rank in enumerate(ranks):
        window = np.concatenate(embeddings[i : i + 2] + embeddings[i + 3 : i + 5])
        hidden = window @ layers.into_hidden + layers.hidden_biases
        prefix = 0
        for depth, digit in enumerate(digits := digits_of(rank)):
            prefix_embedding = layers.prefixes[
                prefix if depth < 3 else 1024 + prefix % n_rows
            ] * (depth > 0)
            activations = np.maximum(hidden + prefix_embedding, 0)
            logits = (
                layers.into_digits[depth] @ activations
                + layers.digit_biases[depth, :, 0]
            )
            n_digits = (
                max_digits[depth] + 1 if digits[:depth] == max_digits[:depth] else 32
            )
            total += logits[digit] - math.log(np.exp(logits[:n_digits]).sum())
            prefix = 32 * prefix + digit
    return total


def test_rank_encodings_are_unique_and_prefix_free():
    ranks = np.array([*range(4300), 135_299, 135_300, 2**32, 10**11])[::-1]
    encodings = [[] for _ in ranks]
    for _, digits in iter_rank_digits(ranks):
        for i, digit in enumerate(digits):
            encodings[i].append(digit)
    assert encodings == list(map(digits_of, ranks.tolist()))
    prefixes = {tuple(digits[:n]) for digits in encodings for n in range(len(digits))}
    assert len(set(map(tuple, encodings)) - prefixes) == len(ranks)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.5, len(NETWORK.initial_weights(0)))
    ranks = np.array([0, 3, 3, 4, 70, 70, 131, 132, 2000, 4300, 4999, 1])
    windows = build_context_windows(ranks, np.array([0, 1, 1, 12]), 2)

    gradient_parts = NETWORK.gradient(NETWORK.layers(weights), windows)
    gradient = np.zeros_like(weights)
    gradient[-len(gradient_parts.dense) :] = gradient_parts.dense
    for table, (rows, row_gradients) in zip(
        NETWORK.layers(gradient), gradient_parts[:2], strict=False
    ):
        table[rows] = row_gradients

    def estimate_derivative(index):
        step = 1e-6 * (np.arange(len(weights)) == index)
        low, high = (
            NETWORK.log_probabilities(weights + sign * step, windows)
            for sign in (-1, 1)
        )
        return (low.sum() - high.sum()) / 2e-6

    indices = [*np.flatnonzero(gradient)[::7], *rng.integers(len(weights), size=100)]
    assert gradient[indices] == pytest.approx(
        list(map(estimate_derivative, indices)), abs=1e-5
    )


def test_windows_mask_target_word_and_respect_text_boundaries():
    weights = np.random.default_rng(0).normal(0, 0.5, len(NETWORK.initial_weights(0)))
    texts = [[1, 2, 3], [], [4], list(range(0, 4800, 120))]
    windows = build_context_windows(
        np.array(sum(texts, [])), np.array([0, 3, 3, 4, 44]), 2
    )
    expected = sum(reference_log_likelihood(NETWORK, weights, ranks) for ranks in texts)
    assert NETWORK.log_probabilities(weights, windows).sum() == pytest.approx(expected)


def test_word_probabilities_sum_to_one():
    weights = np.random.default_rng(0).normal(0, 0.5, len(NETWORK.initial_weights(0)))
    single_word_windows = build_context_windows(
        np.arange(NETWORK.n_words), np.arange(NETWORK.n_words + 1), 2
    )
    assert np.exp(
        NETWORK.log_probabilities(weights, single_word_windows)
    ).sum() == pytest.approx(1)


@pytest.mark.parametrize("side", [0, 1])
def test_predicts_word_from_left_or_right_context(side):
    first_words = np.random.default_rng(0).integers(0, 8, 20_000)
    pairs = np.column_stack([first_words, first_words + 8])
    windows = build_context_windows(pairs.ravel(), np.arange(0, pairs.size + 1, 2), 2)
    weights = NETWORK.train(NETWORK.initial_weights(0), windows, pace=1, seed=0)
    assert NETWORK.log_probabilities(weights, windows)[side::2].mean() > -0.2


def test_predicts_words_from_context_with_large_vocabulary(spark):
    texts = [" ".join(f"w{(7 * n + i) % 600}" for i in range(100)) for n in range(300)]
    docs = documents(spark, [(*row, None) for row in enumerate(texts)])
    scores = score_documents(docs, train_masked_model(docs)).collect()
    assert max(row.pseudo_perplexity for row in scores) < 1.1


def test_sample_corpus_scores_match_reference(spark, small_dir, sample_rows):
    model = train_masked_model(read_table(spark, small_dir, "documents"))
    ranks = {
        word_hash % 2**64: rank
        for word_hash, rank in collect_sorted_rows(model.vocabulary.ranks)
    }
    texts = {
        doc_id: [
            ranks[xxhash.xxh3_64_intdigest(word.encode())] for word in split_words(text)
        ]
        for doc_id, text, _ in sample_rows
    }
    counts = Counter(rank for text in texts.values() for rank in text)
    frequency_buckets = [counts[rank].bit_length() for rank in range(len(ranks))]
    assert (
        frequency_buckets == sorted(frequency_buckets, reverse=True)
        and len(counts) == len(ranks) > 2**13
    )

    scores = collect_sorted_rows(queries.fluency_scores(spark, small_dir))
    assert {row[0]: row[2] for row in scores} == pytest.approx(
        {
            i: reference_log_likelihood(model.network, model.weights.value, t)
            for i, t in texts.items()
        },
        rel=1e-5,
    )


def test_held_out_text_has_lower_perplexity_than_shuffled_text(strained):
    rng = Random(0)
    slots = [
        "The A",
        "red old calm wild",
        "fox cat owl",
        "sees likes",
        "corn. milk. rain. snow.",
    ]

    def generate_words():
        return [rng.choice(slot.split()) for slot in slots * 40]

    corpus = documents(
        strained, [(i, " ".join(generate_words()), None) for i in range(1200)]
    )
    model = train_masked_model(
        corpus, TrainingConfig(least_waves=2, shard_words=80_001)
    )

    held_out = [generate_words() for _ in range(20)]
    held_out += [rng.sample(words, len(words)) for words in held_out]
    vocabulary = [word for slot in slots for word in slot.split()]
    held_out += [[word] for word in vocabulary]
    rows = [(i, " ".join(words), None) for i, words in enumerate(held_out)]
    scores = (
        score_documents(documents(strained, rows), model).orderBy("doc_id").collect()
    )

    optimal_perplexity = math.prod(len(slot.split()) for slot in slots) ** (
        1 / len(slots)
    )
    assert all(row.pseudo_perplexity < 1.2 * optimal_perplexity for row in scores[:20])
    assert all(row.pseudo_perplexity > 4 * optimal_perplexity for row in scores[20:40])
    assert sum(math.exp(row.log_likelihood) for row in scores[40:]) == pytest.approx(
        1, abs=0.01
    )


def test_edge_case_scores_are_independent_of_partitioning_and_broadcast_limit(strained):
    rows = make_edge_case_rows()
    docs = documents(strained, rows)
    config = TrainingConfig(least_rows=1, shard_words=9000)
    scores = collect_sorted_rows(
        score_documents(docs, train_masked_model(docs, config))
    )
    assert [row[:2] for row in scores] == sort_rows(
        (i, len(split_words(text))) for i, text, _ in rows
    )
    for _, n_words, log_likelihood, perplexity in scores:
        assert perplexity > 1 if n_words else (log_likelihood, perplexity) == (0, None)

    strained.conf.set(BROADCAST_WORDS.name, 10)
    try:
        model = train_masked_model(docs.repartition(3), config)
    finally:
        strained.conf.unset(BROADCAST_WORDS.name)
    retrained_scores = collect_sorted_rows(score_documents(docs, model))
    assert [row[2] for row in retrained_scores] == pytest.approx(
        [row[2] for row in scores]
    )


def test_model_trained_on_empty_corpus_can_score_documents(strained):
    model = train_masked_model(documents(strained, []))
    assert score_documents(documents(strained, []), model).isEmpty()
    (score,) = score_documents(
        documents(strained, [(1, "new words", None)]), model
    ).collect()
    assert score.pseudo_perplexity == pytest.approx(1)
