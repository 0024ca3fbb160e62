"""Rule-based document quality filtering, and host filtering by document failure rate.

A host that mostly serves low-quality text also serves some that no rule catches, so all of its
documents are dropped. Raw failure rates would reject small hosts by chance, so rates are shrunk
towards a beta prior fitted to all hosts, and a host is rejected only on strong evidence.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelbook.llm.corpus import select_keyed_texts, map_texts, pack_rows, sanitize_text
from reelbook.llm.workers.text_signals import SIGNALS, measure_batches
from reelbook.operators.joins import (
    anti_join,
    bloom_prefilter,
    bloom_rejected_rows,
    salted_lookup,
)
from reelbook.workspace import keep, materialize_with_count

# Each rule is a SQL predicate on the `compute_text_metrics` columns; matching documents fail it.
BASE_RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
}
RULES = BASE_RULES | {
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "echoed_words": "100 * n_echo_words > 30 * n_words",
    "symbols": "100 * n_symbols > 25 * n_words",
    "capitals": "100 * n_capital_words > 60 * n_words",
    "few_letters": "100 * n_letter_words < 60 * n_words",
    "word_length": "word_chars not between 2 * n_words and 15 * n_words",
}

# Pseudo-rule that a document fails if it fails any other rule.
_ANY_FAILURE = "failure"

# Bounds on the prior's effective sample size, in documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior on a host's failure rate; `strength` is its effective sample size."""

    mean: float
    strength: float

    @classmethod
    def from_moments(
        cls, mean: float, variance: float, mean_inverse_size: float
    ) -> "BetaPrior":
        """Fit the prior to the mean and variance of host rates, given the mean of 1 / host size.

        Only variance in excess of sampling noise reflects real differences between hosts.
        """
        max_variance = mean * (1 - mean)
        excess_variance = variance - max_variance * mean_inverse_size
        if excess_variance <= 0 or mean_inverse_size == 1:
            return cls(mean, _STRONGEST_PRIOR)
        strength = max_variance * (1 - mean_inverse_size) / excess_variance - 1
        return cls(mean, min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR))

    def shrink(self, n_failed: Column, n_docs: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (n_failed + self.mean * self.strength) / (n_docs + self.strength)

    def deviation(self, rate: Column, n_docs: Column) -> Column:
        """Return the posterior standard deviation, given the posterior mean `rate`."""
        return F.sqrt(rate * (1 - rate) / (n_docs + self.strength + 1))


def host_of(url: Column) -> Column:
    """Extract a URL's lowercase host without a leading `www.`, or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def compute_text_metrics(docs: DataFrame, host: Column | str = "source") -> DataFrame:
    """Return each document's `host` and text metrics, splitting words on ASCII whitespace.

    - `n_words`, `word_chars`: the number of words and their total length in code points;
    - `n_symbols`: occurrences of the characters `#*$%&|<>`;
    - `n_lines`, `n_dup_lines`: non-blank lines, and those that duplicate an earlier line;
    - `n_repeat_words`: words covered by word 8-grams that occur more than once;
    - `n_letter_words`, `n_capital_words`, `n_echo_words`: words that contain a letter, are
      uppercase, or repeat the previous word, respectively.
    """
    return _compute_metrics(select_keyed_texts(docs, _as_host(host)))


def evaluate_hosts(
    metrics: DataFrame,
    rules: Mapping[str, str] = RULES,
    max_failure_rate: float = 0.5,
    n_stddevs: float = 2.0,
) -> DataFrame:
    """Return `n_docs`, the smoothed `<rule>_rate`s and `failure_rate`, and `host_rejected` per `host`.

    A host is rejected if its `failure_rate` minus `n_stddevs` posterior standard deviations exceeds
    both `max_failure_rate` and the mean rate across hosts. Documents with a null host are excluded.
    """
    predicates = {name: F.expr(rule) for name, rule in rules.items()}
    predicates[_ANY_FAILURE] = F.size(_failed_rules(rules)) > 0
    failure_counts = (
        F.count_if(predicate).alias(name) for name, predicate in predicates.items()
    )
    by_host = metrics.where(F.isnotnull("host")).groupBy("host")
    host_counts = keep(by_host.agg(F.count("*").alias("n_docs"), *failure_counts))

    n_docs = F.col("n_docs")
    priors = _fit_priors(host_counts, list(predicates))
    rates = {name: prior.shrink(F.col(name), n_docs) for name, prior in priors.items()}
    lower_bound = rates[_ANY_FAILURE] - n_stddevs * priors[_ANY_FAILURE].deviation(
        rates[_ANY_FAILURE], n_docs
    )
    return host_counts.select(
        "host",
        "n_docs",
        *(rate.alias(f"{name}_rate") for name, rate in rates.items()),
        (lower_bound > max(max_failure_rate, priors[_ANY_FAILURE].mean)).alias(
            "host_rejected"
        ),
    )


def evaluate_documents(
    docs: DataFrame,
    *,
    host: Column | str = "source",
    rules: Mapping[str, str] = RULES,
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """Return the `compute_text_metrics` columns plus `failed_rules`, `host_failure_rate`,
    `host_rejected` and `kept`.

    A document is kept if it passes every rule and its host is not rejected. A null or empty text
    has all-zero metrics and so fails as too short. A document with a null host is evaluated by the
    rules alone. Duplicate rows each count towards the host's rate. A value exactly at a rule's
    threshold passes.
    """
    metrics = keep(compute_text_metrics(docs, host))
    host_stats = evaluate_hosts(metrics, rules, max_failure_rate).select(
        "host",
        F.col(f"{_ANY_FAILURE}_rate").alias("host_failure_rate"),
        "host_rejected",
    )
    evaluated = salted_lookup(metrics, host_stats, ["host"]).fillna(
        False, ["host_rejected"]
    )
    evaluated = evaluated.withColumn("failed_rules", _failed_rules(rules))
    return evaluated.withColumn(
        "kept", (F.size("failed_rules") == 0) & ~F.col("host_rejected")
    )


def drop_low_quality(
    docs: DataFrame,
    *,
    host: Column | str = "source",
    rules: Mapping[str, str] = RULES,
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """Return the rows of `docs` that `evaluate_documents` marks as `kept`, unchanged.

    Each row is carried alongside its metrics, so only rows that may belong to a rejected host
    are shuffled.
    """
    metrics = _compute_metrics(
        pack_rows(docs, host=_as_host(host), text=sanitize_text())
    )
    passes_rules = F.size(_failed_rules(rules)) == 0
    metrics = keep(metrics.withColumn("row", F.when(passes_rules, F.col("row"))))
    host_stats = evaluate_hosts(metrics, rules, max_failure_rate)
    rejected_hosts, n_rejected = materialize_with_count(
        host_stats.where("host_rejected").select("host")
    )
    valid_df = metrics.where(passes_rules).select("host", "row")
    if n_rejected:
        false_positives = anti_join(
            bloom_prefilter(valid_df, rejected_hosts, ["host"]),
            rejected_hosts,
            ["host"],
        )
        valid_df = bloom_rejected_rows(valid_df, rejected_hosts, ["host"]).unionByName(
            false_positives
        )
    return valid_df.select("row.*")


def _as_host(host: Column | str) -> Column:
    return (F.col(host) if isinstance(host, str) else host).cast("string").alias("host")


def _compute_metrics(df: DataFrame) -> DataFrame:
    metrics_schema = StructType.fromDDL(", ".join(f"{name} long" for name in SIGNALS))
    return map_texts(
        df, measure_batches, StructType([*df.drop("text").schema, *metrics_schema])
    )


def _failed_rules(rules: Mapping[str, str]) -> Column:
    return F.array_compact(
        F.array(*(F.when(F.expr(rule), name) for name, rule in rules.items()))
    )


def _fit_priors(host_counts: DataFrame, rules: list[str]) -> dict[str, BetaPrior]:
    def compute_moments(rule: str) -> Column:
        rate = F.col(rule) / F.col("n_docs")
        values = F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("n_docs"))
        # Round off floating-point noise from Spark's non-deterministic summation order.
        return F.array(*(F.round(F.zeroifnull(value), 10) for value in values))

    stats = host_counts.agg(*map(compute_moments, rules)).first()
    return {
        rule: BetaPrior.from_moments(*moments)
        for rule, moments in zip(rules, stats, strict=True)
    }
