"""Detect secrets in text batches using regex patterns and a token sequence tagger."""

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from reelbook.llm.workers.chain_field import BEGIN, INSIDE, N_TAGS, OUTSIDE, decode
from reelbook.llm.workers.ragged import (
    concat_ranges,
    replace_text,
    slice_batches,
    to_numpy,
)
from reelbook.llm.workers.secret_features import (
    N_TEMPLATES,
    VALUES_PER_TEMPLATE,
    Tokens,
)

Span = tuple[str, int, int]

# Maps each kind to a regex whose last group captures the secret, and that group's minimum length.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]{14,})", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
TAGGED = "tagged"
KINDS = [*PATTERNS, TAGGED]

CHAIN_TOKENS = 24

_SPAN_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def scan_batches(
    tagger: Broadcast, whole_matches: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace `text` and `file_kind` with detected `spans`, sorted by start, then `KINDS` order."""
    # Pad to four columns: NumPy gathers 16-byte rows much faster than 12-byte rows.
    weights = np.zeros((N_TEMPLATES * VALUES_PER_TEMPLATE, N_TAGS + 1), np.float32)
    weights[tagger.value["features"], :N_TAGS] = tagger.value["weights"]
    weight_tables = np.split(weights, N_TEMPLATES)
    for batch in slice_batches(batches):
        tokens = Tokens(batch["text"])
        scores = np.zeros((len(tokens.starts), N_TAGS + 1), np.float32)
        features = tokens.features(batch["file_kind"].to_pylist())
        for table, values in zip(weight_tables, features, strict=True):
            scores += table.take(values, axis=0)
        tags = decode(
            scores[:, :N_TAGS], tagger.value["transitions"], tokens.begins_line
        )
        matched = _matched_spans(batch["text"], whole_matches)
        spans = map(_combine_spans, matched, _tagged_spans(tokens, tags))
        yield replace_text(
            batch.drop_columns("file_kind"), spans=pa.array(spans, _SPAN_TYPE)
        )


def chain_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split texts with labelled `spans` into training sequences of `features` and `tags`.

    Each sequence has `CHAIN_TOKENS` tokens. Sequences that overlap an unlabelled `PATTERNS` match
    are dropped because the match has no ground truth.
    """
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        tokens = Tokens(row["text"])
        values = np.column_stack(list(tokens.features(row["file_kind"].to_pylist())))
        features = (values + VALUES_PER_TEMPLATE * np.arange(N_TEMPLATES)).astype(
            np.int32
        )
        tags = _spans_to_tags(
            tokens, [(span["start"], span["end"]) for span in row["spans"][0].as_py()]
        )
        regex_tags = _spans_to_tags(
            tokens, [span[1:] for span in _matched_spans(row["text"])[0]]
        )

        # Pad the last sequence by wrapping around to the start of the text.
        n_sequences = -(-len(tags) // CHAIN_TOKENS)
        sequences = np.resize(np.arange(len(tags)), (n_sequences, CHAIN_TOKENS))
        is_valid = ~((regex_tags != OUTSIDE) & (tags == OUTSIDE))[sequences].any(axis=1)
        columns = {
            "features": features[sequences[is_valid]],
            "tags": tags[sequences[is_valid]],
        }
        yield pa.record_batch(
            {
                name: pa.array(map(bytes, rows), pa.binary())
                for name, rows in columns.items()
            }
        )


def _matched_spans(texts: pa.Array, whole_matches: bool = False) -> list[list[Span]]:
    """Return each text's leftmost non-overlapping matches per kind that meet the minimum length."""
    spans = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in PATTERNS.items():
        compiled = re.compile(pattern, re.ASCII)
        for row in np.flatnonzero(to_numpy(pc.match_substring_regex(texts, pattern))):
            for match in compiled.finditer(texts[row].as_py()):
                start, end = match.span(compiled.groups)
                if end - start >= min_length:
                    spans[row].append(
                        (kind, match.start() if whole_matches else start, end)
                    )
    return spans


def _tagged_spans(tokens: Tokens, tags: np.ndarray) -> list[list[Span]]:
    """Convert BIO tags to secret spans for each text, with offsets in code points."""
    is_secret = tags != OUTSIDE
    continues_span = (tags == INSIDE) & np.roll(is_secret, 1) & ~tokens.begins_line
    first_idx = np.flatnonzero(is_secret & ~continues_span)
    last_idx = np.flatnonzero(is_secret & ~np.roll(continues_span, -1))
    rows = tokens.offsets.searchsorted(first_idx, "right") - 1

    bounds = np.stack(
        [tokens.text_starts[rows], tokens.starts[first_idx], tokens.ends[last_idx]]
    )
    n_continuation_bytes = np.flatnonzero(_is_continuation_byte(tokens)).searchsorted(
        bounds
    )
    text_starts, starts, ends = bounds - n_continuation_bytes
    spans = [[] for _ in tokens.offsets[1:]]
    for row, start, end in np.column_stack(
        [rows, starts - text_starts, ends - text_starts]
    ).tolist():
        spans[row].append((TAGGED, start, end))
    return spans


def _spans_to_tags(tokens: Tokens, spans: list[tuple[int, int]]) -> np.ndarray:
    """Convert a single text's secret spans, given as code point offsets, to per-token BIO tags."""
    byte_offsets = np.flatnonzero(np.append(~_is_continuation_byte(tokens), True))
    starts, ends = byte_offsets.take(
        np.array(spans, np.int64).reshape(-1, 2).T, mode="clip"
    )
    start_idx = tokens.ends.searchsorted(starts, "right")
    stop_idx = tokens.starts.searchsorted(ends)
    start_idx, stop_idx = (
        start_idx[start_idx < stop_idx],
        stop_idx[start_idx < stop_idx],
    )
    tags = np.full(len(tokens.starts), OUTSIDE, np.int8)
    tags[concat_ranges(start_idx, stop_idx - start_idx)] = INSIDE
    tags[start_idx] = BEGIN
    return tags


def _is_continuation_byte(tokens: Tokens) -> np.ndarray:
    return tokens.data >> 6 == 0b10


def _combine_spans(matched: list[Span], tagged: list[Span]) -> list[Span]:
    """Return all regex spans, plus the tagger spans not contained in any regex span."""
    matched.sort(key=lambda span: span[1])
    starts = [start for _, start, _ in matched]
    max_ends = list(accumulate((end for *_, end in matched), max, initial=-1))
    uncovered = [
        span for span in tagged if max_ends[bisect_right(starts, span[1])] < span[2]
    ]
    return sorted(matched + uncovered, key=lambda span: (span[1], KINDS.index(span[0])))
