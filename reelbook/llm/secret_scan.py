"""Detect keys and passwords with patterns and a conditional random field (Lafferty, 2001).

Patterns match well-known formats, and the CRF detects the rest. It assigns each token a BIO
(begin, inside, outside) tag based on its shape, the surrounding words, and the file's type and
style. Viterbi decoding picks the best tag sequence for a whole line, so a secret that punctuation
splits into several tokens is returned as one span.
"""

import math
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbook.llm.corpus import doc_id, map_texts, sample_rows, sanitize_text
from reelbook.llm.workers import chain_field
from reelbook.llm.workers.ragged import raw_bytes
from reelbook.llm.workers.secret_examples import plant_batches
from reelbook.llm.workers.secret_features import N_TEMPLATES
from reelbook.llm.workers.secret_spans import CHAIN_TOKENS, chain_batches, scan_batches
from reelbook.workspace import keep

# CRF parameters: the features, their per-tag weights, and the tag transition weights.
Tagger = dict[str, np.ndarray]


def inject_synthetic_secrets(
    docs: DataFrame,
    *,
    file_kind: str | None = None,
    max_rows: int = 500,
    n_plants: int = 8000,
) -> DataFrame:
    """Generate labelled rows for `train_tagger` from an unlabelled corpus.

    Injects about `n_plants` snippets in total into at most `max_rows` documents, sampled by hash.
    Half of the snippets contain a synthetic secret. The rest are hard negatives, such as UUIDs.
    """
    texts = docs.select(doc_id(), sanitize_text().alias("text"), _file_kind(file_kind))
    sampled_docs = keep(sample_rows(texts, max_rows))
    return sampled_docs.mapInArrow(
        partial(plant_batches, math.ceil(n_plants / max(sampled_docs.count(), 1))),
        "text string, file_kind string, spans array<struct<start: long, end: long>>",
    )


def train_tagger(labelled: DataFrame, *, max_chains: int = 20_000) -> Tagger:
    """Fit the CRF to rows of `text`, `file_kind` and secret `spans`.

    Executors split the texts into short feature sequences (chains), and at most `max_chains` are
    sampled by hash for training. Null spans are treated as empty. A tagger trained on empty input
    detects nothing.
    """
    spans = F.coalesce(F.array_compact("spans"), F.array())
    examples = labelled.select(
        sanitize_text().alias("text"), _file_kind("file_kind"), spans.alias("spans")
    )
    chains = keep(map_texts(examples, chain_batches, "features binary, tags binary"))
    sample = sample_rows(chains, max_chains).toArrow()
    features, tags = (
        raw_bytes(sample[name].combine_chunks())[0] for name in chains.columns
    )
    return chain_field.fit(
        features.view(np.int32).reshape(-1, CHAIN_TOKENS, N_TEMPLATES),
        tags.reshape(-1, CHAIN_TOKENS),
    )


def find_secrets(
    docs: DataFrame,
    tagger: Tagger,
    *,
    file_kind: str | None = None,
    whole_matches: bool = False,
) -> DataFrame:
    """Return each document's secret `spans`: a `kind` and a code point range [`start`, `end`).

    - `assign`: a value of 12 or more characters assigned to a password, secret, token or API key.
      With `whole_matches`, the span starts at the variable name instead of the value;
    - `access`: `AKIA` followed by uppercase letters or digits, 18 or more characters in total;
    - `hex`: 16 or more lowercase hexadecimal digits;
    - `tagged`: anything the `tagger` detects that the patterns above do not cover.

    Kinds may overlap, and spans with the same start are ordered as above. `file_kind` names a file
    type column, such as the extension. A null or empty text has no spans. No shuffle is needed.
    """
    texts = docs.select(doc_id(), sanitize_text().alias("text"), _file_kind(file_kind))
    return map_texts(
        texts,
        partial(
            scan_batches,
            docs.sparkSession.sparkContext.broadcast(tagger),
            whole_matches,
        ),
        "doc_id long, spans array<struct<kind: string, start: long, end: long>>",
    )


def _file_kind(column: str | None) -> Column:
    return (
        (F.lit(None) if column is None else F.col(column))
        .cast("string")
        .alias("file_kind")
    )
