"""Score toxicity with a linear classifier over naive Bayes features (Wang and Manning, 2012).

Features are the character n-grams of words, so a word unseen in training is recognized by its
stem. Each feature is scaled by its log-count ratio: the log of its frequency in toxic texts
relative to clean ones. Logistic regression then regularizes less on n-grams that naive Bayes
already finds predictive, which makes a few dozen toxic examples enough to get started.

N-gram counts cover all labelled texts; only the regression is fitted on a bounded sample.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbook.llm.corpus import (
    doc_id,
    map_texts,
    select_texts,
    sample_rows,
    sanitize_text,
)
from reelbook.llm.workers import char_grams, logistic
from reelbook.llm.workers.ragged import lengths_to_offsets, to_numpy
from reelbook.operators.joins import lookup, bloom_prefilter
from reelbook.workspace import keep, scratch_scope


@dataclass(frozen=True)
class ClassifierConfig:
    """Feature selection and training settings for the classifier.

    Of the n-grams with a length in `widths` and a G statistic of at least `least_evidence`, the
    `max_features` most discriminative are selected. The classifier is fitted on at most `max_rows`
    rows per class, sampled by hash, with an L2 `penalty`.
    """

    widths: range = range(3, 9)
    least_evidence: float = 16.0
    max_features: int = 4096
    max_rows: int = 10_000
    penalty: float = 3.0


@dataclass(frozen=True)
class ToxicityModel:
    """The selected n-gram hashes (`grams`), their log-count `ratios` and their fitted `weights`."""

    widths: range
    grams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float


def attach_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Join each labelled document's `text` to its `toxic` label, taking the max if it has several."""
    doc_labels = labels.select(doc_id(), _label()).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return lookup(
        bloom_prefilter(select_texts(docs), doc_labels, ["doc_id"]),
        doc_labels,
        ["doc_id"],
    )


def train_toxicity_model(
    labelled: DataFrame, config: ClassifierConfig = ClassifierConfig()
) -> ToxicityModel:
    """Train a classifier on rows of `text` and `toxic` (true or non-zero for a toxic text).

    Rows with a null label are ignored, and duplicate rows each count. Classes are weighted equally
    regardless of imbalance. The model does not depend on partitioning, as feature selection breaks
    ties by n-gram hash. If either class is missing, the model scores everything 0.5.
    """
    with scratch_scope(labelled.sparkSession):
        train_df = keep(
            labelled.select(sanitize_text().alias("text"), _label()).dropna()
        )
        ngrams, ratios = _select_ngrams(train_df, config)
        weights, bias = (
            _fit(train_df, ngrams, ratios, config) if len(ngrams) else (ratios, 0.0)
        )
    return ToxicityModel(config.widths, ngrams, ratios, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Compute a `score` between 0 and 1 for each document from its text alone, with no shuffle.

    Case and punctuation are ignored, and each word counts once per text. All parts of a long text
    are weighted equally. A null or empty text scores the same as any text with no selected n-grams.
    """
    weights = model.ratios * model.weights
    score_fn = partial(
        char_grams.score_batches, model.widths, model.grams, weights, model.bias
    )
    return map_texts(select_texts(docs), score_fn, "doc_id long, score double")


def _label() -> Column:
    return F.col("toxic").cast("boolean").cast("int").alias("toxic")


def _select_ngrams(
    train_df: DataFrame, config: ClassifierConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and log-count ratios of the most discriminative n-grams."""
    count_fn = partial(char_grams.count_grams, config.widths)
    totals = [F.zeroifnull(F.sum(name)).alias(name) for name in ("clean", "toxic")]
    partial_counts = map_texts(train_df, count_fn, "gram long, clean long, toxic long")
    counts = keep(partial_counts.groupBy("gram").agg(*totals))
    n_clean, n_toxic = counts.agg(*totals).first()
    if not (n_clean and n_toxic):
        return np.zeros(0, np.int64), np.zeros(0)

    class_shares = {
        "clean": n_clean / (n_clean + n_toxic),
        "toxic": n_toxic / (n_clean + n_toxic),
    }
    g_statistic = sum(
        2
        * F.col(name)
        * F.zeroifnull(F.log(F.col(name) / F.expr("clean + toxic") / share))
        for name, share in class_shares.items()
    )
    # Smooth with one pseudo-count, split in proportion to class size so neither class is favoured.
    log_clean, log_toxic = (
        F.log1p(F.col(name) / share) for name, share in class_shares.items()
    )
    significant = counts.where(g_statistic >= config.least_evidence).orderBy(
        -g_statistic, "gram"
    )
    selected = (
        significant.limit(config.max_features)
        .select("gram", log_toxic - log_clean)
        .toArrow()
    )
    ngrams, ratios = (column.to_numpy() for column in selected.sort_by("gram").columns)
    return ngrams, ratios


def _fit(
    train_df: DataFrame,
    ngrams: np.ndarray,
    ratios: np.ndarray,
    config: ClassifierConfig,
) -> tuple[np.ndarray, float]:
    features = map_texts(
        train_df.withColumn("text_hash", F.xxhash64("text")),
        partial(char_grams.describe_batches, config.widths, ngrams),
        "toxic int, text_hash long, columns array<int>, values array<float>",
    )
    features = keep(features)
    class_dfs = (features.where(F.col("toxic") == label) for label in (0, 1))
    sample = pa.concat_tables(
        sample_rows(df, config.max_rows).toArrow() for df in class_dfs
    )
    indices, values = (sample[name].combine_chunks() for name in ("columns", "values"))
    offsets = lengths_to_offsets(to_numpy(indices.value_lengths()))
    columns = to_numpy(indices.flatten())
    scaled = logistic.SparseRows(
        offsets, columns, to_numpy(values.flatten()) * ratios[columns]
    )
    return logistic.fit(scaled, sample["toxic"].to_numpy(), len(ngrams), config.penalty)
