"""A linear-chain conditional random field (CRF) for BIO tagging."""

import numpy as np

OUTSIDE, BEGIN, INSIDE = range(3)
N_TAGS = 3

_EPOCHS = 4
_CHAINS_PER_STEP = 256
_MIN_STEPS = 120
_LEARNING_RATE = 0.4
_WEIGHT_DECAY = 0.01


def compute_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients with respect to `scores` and `transitions`.

    `tags` has shape (positions, chains) and `scores` has shape (positions, chains, tags). Each
    gradient is the expected counts from the forward-backward algorithm minus the observed counts.
    """
    emit = np.exp(scores - scores.max(axis=2, keepdims=True))
    trans = np.exp(transitions)
    forward = emit.copy()
    backward = np.ones_like(emit)
    for position in range(1, len(emit)):
        forward[position] = _normalize(forward[position - 1] @ trans * emit[position])
        backward[-position - 1] = _normalize(
            (backward[-position] * emit[-position]) @ trans.T
        )

    left = forward[:-1].reshape(-1, N_TAGS)
    right = (backward * emit)[1:].reshape(-1, N_TAGS)
    totals = (left @ trans * right).sum(axis=1, keepdims=True)
    observed_counts = np.bincount(
        (tags[:-1] * N_TAGS + tags[1:]).ravel(), minlength=N_TAGS**2
    )
    transition_grad = (left / totals).T @ right * trans - observed_counts.reshape(
        N_TAGS, N_TAGS
    )
    return _normalize(forward * backward) - np.eye(N_TAGS)[tags], transition_grad


def fit(features: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
    """Fit the CRF on equal-length chains by maximizing the conditional likelihood with AdaGrad.

    `tags` has shape (chains, positions), and `features` adds a third axis of feature IDs. Returns
    the observed `features`, their `weights` per tag, and the `transitions` matrix.
    """
    feature_ids = np.unique(features)
    feature_to_row = np.zeros(feature_ids.max(initial=0) + 1, np.intp)
    feature_to_row[feature_ids] = np.arange(len(feature_ids))
    parameters = np.zeros((len(feature_ids) + N_TAGS, N_TAGS))
    weights = parameters[:-N_TAGS]
    transitions = parameters[-N_TAGS:]
    squared_grad_sum = np.ones_like(parameters)
    rng = np.random.default_rng(0)

    n_steps = (
        max(_EPOCHS * len(tags) // _CHAINS_PER_STEP, _MIN_STEPS) if len(tags) else 0
    )
    for _ in range(n_steps):
        chain_ids = rng.integers(len(tags), size=_CHAINS_PER_STEP)
        active_rows = feature_to_row[features[chain_ids].T]
        scores = sum(weights.take(rows, axis=0) for rows in active_rows)
        score_grad, transition_grad = compute_gradients(
            scores, transitions, tags[chain_ids].T
        )
        weight_grad = [
            np.bincount(
                active_rows.ravel(),
                np.tile(tag_grad, len(active_rows)),
                len(feature_ids),
            )
            for tag_grad in score_grad.reshape(-1, N_TAGS).T
        ]
        gradient = np.vstack([np.transpose(weight_grad), transition_grad])
        gradient += _WEIGHT_DECAY * parameters
        squared_grad_sum += gradient**2
        parameters -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return {"features": feature_ids, "weights": weights, "transitions": transitions}


def decode(
    scores: np.ndarray, transitions: np.ndarray, is_chain_start: np.ndarray
) -> np.ndarray:
    """Return the most likely tags for concatenated chains, assuming `OUTSIDE` around each chain.

    If a token's emission score favours `OUTSIDE` by more than any two transitions can offset, it is
    `OUTSIDE` on every optimal path. Chains are split at these tokens, and Viterbi runs on the rest.
    """
    gain_in = (transitions - transitions[:, [OUTSIDE]]).max(axis=0)
    gain_out = (transitions - transitions[OUTSIDE]).max(axis=1)
    is_candidate = np.zeros(len(scores), bool)
    for tag in (BEGIN, INSIDE):
        is_candidate |= (
            scores[:, tag] + float(gain_in[tag] + gain_out[tag]) > scores[:, OUTSIDE]
        )

    positions = np.flatnonzero(is_candidate)
    starts = np.flatnonzero(
        (np.diff(positions, prepend=-2) > 1) | is_chain_start[positions]
    )
    tags = np.full(len(scores), OUTSIDE, np.int8)
    tags[positions] = _viterbi(scores[positions], transitions, starts)
    return tags


def _viterbi(
    scores: np.ndarray, transitions: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Run Viterbi decoding, vectorized across chains sorted by descending length."""
    lengths = np.diff(starts, append=len(scores))
    order = np.argsort(-lengths)
    starts, lengths = starts[order], lengths[order]
    n_active = (-lengths).searchsorted(-np.arange(lengths.max(initial=0)))

    best = np.full((len(starts), N_TAGS), -np.inf)
    best[:, OUTSIDE] = 0
    backpointers = np.empty((len(scores), N_TAGS), np.int8)
    for position, n in enumerate(n_active):
        indices = starts[:n] + position
        paths = best[:n, :, None] + transitions
        backpointers[indices], best[:n] = (
            paths.argmax(axis=1),
            paths.max(axis=1) + scores[indices],
        )

    tags = np.empty(len(scores), np.int8)
    current = (best + transitions[:, OUTSIDE]).argmax(axis=1)
    for position, n in reversed(list(enumerate(n_active))):
        indices = starts[:n] + position
        tags[indices] = current[:n]
        current[:n] = backpointers[indices, current[:n]]
    return tags


def _normalize(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=-1, keepdims=True)
