"""Score documents by masked pseudo-likelihood (Besag, 1975; Salazar et al., 2020).

Each word is masked in turn and predicted by a network from its left and right context. The
vocabulary is a table of all words in the corpus. Every word has its own input and output
representation in the network, which grows with the vocabulary. Words are ranked by log2 frequency
bucket and then by prefix and suffix, so that words with adjacent ranks behave similarly.

Training is data-parallel and covers all texts. They are hashed into shards, each task trains a
model replica on its shard, and the replicas are averaged before the next wave of shards starts.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbook.functions.numbers import quotient
from reelbook.functions.text import collect_in_order
from reelbook.llm.corpus import (
    DOCUMENT_KEYS,
    select_keyed_texts,
    map_texts,
    sanitize_text,
)
from reelbook.llm.workers import masked_words
from reelbook.llm.workers.ragged import bind_group_function
from reelbook.llm.workers.window_network import WindowNetwork
from reelbook.operators.joins import lookup
from reelbook.operators.sequences import Sequences, count_before
from reelbook.settings import SHUFFLE_PARTITIONS, Setting
from reelbook.workspace import (
    keep,
    materialize_with_count,
    materialize_with_metric,
    materialize_with_cleanup,
)

# Maximum number of word ranks to broadcast; the rest are joined. Does not affect results.
BROADCAST_WORDS = Setting("spark.reelbook.broadcastWords", 2**20)

# Words per shard for each network table row, so that a shard's data outweighs the model it emits.
_SHARD_WORDS_PER_ROW = 96

_MODELS_PER_AVERAGE = 16


@dataclass(frozen=True)
class TrainingConfig:
    """Network dimensions and distributed training settings.

    The context window spans `reach` words on each side. The network's tables have
    8 * sqrt(vocabulary size) rows, clamped between `least_rows` and `most_rows`, which bounds the
    broadcast size without dropping any word. Shard size scales with the tables unless
    `shard_words` is set. An epoch gains one wave each time the shard count doubles, and a corpus
    with fewer shards than `least_waves` is repeated. All `epochs` use the same shards.
    """

    reach: int = 2
    embedding: int = 16
    hidden: int = 32
    least_rows: int = 2**12
    most_rows: int = 2**18
    shard_words: int | None = None
    least_waves: int = 3
    epochs: int = 1
    seed: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """The `ranks` of all `n_words` distinct words, their total occurrence count (`n_uses`), and
    a broadcast of the most frequent words' ranks (`common`)."""

    ranks: DataFrame
    n_words: int
    n_uses: int
    common: Broadcast


@dataclass(frozen=True)
class MaskedModel:
    """A masked language model: its vocabulary, network and trained weights."""

    vocabulary: Vocabulary
    network: WindowNetwork
    weights: Broadcast


def train_masked_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> MaskedModel:
    """Build a vocabulary and train a model on all `docs`, splitting words on ASCII whitespace.

    The model does not depend on how `docs` is partitioned, as rank ties are broken by word hash.
    Duplicate texts all contribute to word counts but are deduplicated for training. If the corpus
    has no words, the model assigns probability 1 to the out-of-vocabulary rank.
    """
    return _train(docs, config)[0]


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return each document's `n_words`, `log_likelihood` (the sum of its words' conditional
    log-probabilities) and `pseudo_perplexity` (low for text that resembles the training data).

    Out-of-vocabulary words share the rank after the last known word. A null or blank text has no
    words, a log-likelihood of 0 and a null perplexity.
    """
    return _score(docs, _encode(docs, model.vocabulary), model)


def score_corpus(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on `docs` and score them as in `score_documents`, encoding them only once."""
    model, encoded = _train(docs, config)
    return _score(docs, encoded, model)


def _train(docs: DataFrame, config: TrainingConfig) -> tuple[MaskedModel, DataFrame]:
    """Train a model and return it with the encoded training texts."""
    vocabulary = _build_vocabulary(docs)
    sc = docs.sparkSession.sparkContext
    n_rows = min(
        max(8 * math.isqrt(vocabulary.n_words), config.least_rows), config.most_rows
    )
    dims = config.reach, config.embedding, config.hidden
    network = WindowNetwork(vocabulary.n_words + 1, n_rows, *dims)

    n_shards = 1 + vocabulary.n_uses // (
        config.shard_words or _SHARD_WORDS_PER_ROW * n_rows
    )
    n_waves = min(max(n_shards.bit_length(), config.least_waves), n_shards)
    shards_per_wave = math.ceil(n_shards / n_waves)

    def encode_and_shard() -> DataFrame:
        buckets = {
            "wave": _hash_bucket(config.seed, n_waves),
            "shard": _hash_bucket(~config.seed, shards_per_wave),
        }
        return (
            _encode(docs, vocabulary).withColumns(buckets).sortWithinPartitions("wave")
        )

    sharded = materialize_with_cleanup(docs.sparkSession, encode_and_shard)
    weights = sc.broadcast(network.initial_weights(config.seed))
    n_rounds = config.epochs * max(n_waves, config.least_waves)
    for round_idx in range(n_rounds if vocabulary.n_uses else 0):
        train_fn = bind_group_function(
            masked_words.train_shard, network, weights, 1 - round_idx / n_rounds
        )
        shards = sharded.where(F.col("wave") == round_idx % n_waves)
        for averaged_model in _train_and_average(
            shards, train_fn, shards_per_wave
        ).collect():
            weights.unpersist()
            weights = sc.broadcast(np.frombuffer(averaged_model.weights, np.float32))
    return MaskedModel(vocabulary, network, weights), sharded.drop("wave", "shard")


def _hash_bucket(seed: int, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "text_key"), F.lit(n_buckets))


def _build_vocabulary(docs: DataFrame) -> Vocabulary:
    texts = docs.select(sanitize_text().alias("text"))
    partial_counts = map_texts(
        texts, masked_words.count_words, "word long, form long, count long"
    )
    counts = partial_counts.groupBy("word").agg(
        F.min("form").alias("form"), F.sum("count").alias("count")
    )
    counts = counts.withColumn("rarity", -F.length(F.bin("count")))
    counts, n_occurrences = materialize_with_metric(
        counts, F.zeroifnull(F.sum("count"))
    )
    sorted_words = Sequences.by_range(
        counts.drop("count"), [], ["rarity", "form", "word"]
    )
    ranked = sorted_words.scan(rank=count_before())
    ranks, n_words = materialize_with_count(ranked.rows.select("word", "rank"))
    common = (
        ranks.where(F.col("rank") < BROADCAST_WORDS.of(docs)).toArrow().sort_by("word")
    )
    common = [column.to_numpy() for column in common.columns]
    return Vocabulary(
        ranks, n_words, n_occurrences, docs.sparkSession.sparkContext.broadcast(common)
    )


def _encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each distinct text as a row of `text_key`, `ranks` and `rare_ranks`."""
    encoded = map_texts(
        select_keyed_texts(docs).drop("doc_id"),
        partial(masked_words.encode_batches, vocabulary.common, vocabulary.n_words),
        "text_key binary, ranks binary, rare_words array<long>",
    )
    if len(vocabulary.common.value[0]) == vocabulary.n_words:
        return encoded.dropDuplicates(["text_key"]).withColumnRenamed(
            "rare_words", "rare_ranks"
        )

    encoded = keep(encoded)
    rare_words = encoded.select(
        "text_key", F.posexplode("rare_words").alias("place", "word")
    )
    ranks = collect_in_order(
        F.coalesce("rank", F.lit(vocabulary.n_words)), F.col("place")
    )
    rare_by_text = lookup(rare_words, vocabulary.ranks, ["word"], "left").groupBy(
        "text_key"
    )
    deduplicated = encoded.drop("rare_words").dropDuplicates(["text_key"])
    return deduplicated.join(
        rare_by_text.agg(ranks.alias("rare_ranks")), "text_key", "left"
    )


def _train_and_average(
    shards: DataFrame, train_fn: Callable, n_shards: int
) -> DataFrame:
    """Train a model per shard and average them by tree reduction into at most one `weights` row."""
    schema = "shard long, n_words long, weights binary"
    n_tasks = min(n_shards, SHUFFLE_PARTITIONS.of(shards))
    with_int_ids = shards.withColumn("shard", F.col("shard").cast("int"))
    models = (
        with_int_ids.repartitionById(n_tasks, "shard")
        .groupBy("shard")
        .applyInArrow(train_fn, schema)
    )
    while n_shards > 1:
        grouped = models.withColumn(
            "group", quotient(F.col("shard"), _MODELS_PER_AVERAGE)
        )
        models = grouped.groupBy("group").applyInArrow(
            masked_words.average_models, schema
        )
        n_shards = math.ceil(n_shards / _MODELS_PER_AVERAGE)
    return models


def _score(docs: DataFrame, encoded: DataFrame, model: MaskedModel) -> DataFrame:
    scores = map_texts(
        encoded,
        partial(masked_words.score_batches, model.network, model.weights),
        "text_key binary, n_words long, log_likelihood double",
    )
    return lookup(
        select_keyed_texts(docs).select(*DOCUMENT_KEYS), keep(scores), ["text_key"]
    ).select(
        "doc_id",
        "n_words",
        "log_likelihood",
        F.exp(F.try_divide(-F.col("log_likelihood"), "n_words")).alias(
            "pseudo_perplexity"
        ),
    )
