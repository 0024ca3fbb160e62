import re
import statistics
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelbook.llm import queries
from reelbook.llm.corpus import read_table
from reelbook.llm.quality import (
    BetaPrior,
    drop_low_quality,
    host_of,
    evaluate_documents,
)
from reelbook.llm.workers.text_signals import SIGNALS, measure_batches
from tests.comparing import get_formatted_plan, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    sort_rows,
    generate_prose,
    split_words,
)

TEXT_FRAGMENTS = [
    "a ",
    "b ",
    "a b " * 5,
    "\n",
    "\r\n",
    " ",
    "é#",
    "\xa0",
    "<|>",
    "\x0b",
]


def counts_of(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), min_size=1
    )
)
def test_counts_match_python_reference(texts):
    (batch,) = measure_batches([pa.record_batch({"text": texts})])
    assert [tuple(row.values())[:5] for row in batch.to_pylist()] == list(
        map(counts_of, texts)
    )


def test_recovers_beta_prior_from_noisy_rates():
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 60, 50_000)
    rates = rng.binomial(sizes, rng.beta(3, 9, len(sizes))) / sizes
    prior = BetaPrior.from_moments(rates.mean(), rates.var(), (1 / sizes).mean())
    assert (prior.mean, prior.strength) == pytest.approx((0.25, 12), rel=0.05)


def test_drops_low_quality_host_but_keeps_host_with_few_samples(strained):
    counts_by_host = {"farm": (57, 3), "tiny": (2, 1), None: (30, 1)}
    counts_by_host |= {f"site{n}": (n % 3, 20) for n in range(8)}
    rows = []
    for host, (n_spam, n_clean) in counts_by_host.items():
        for i in range(n_spam + n_clean):
            rows.append(
                (
                    len(rows),
                    "buy now" if i < n_spam else generate_prose(len(rows)),
                    host,
                )
            )
    filtered_df = drop_low_quality(documents(strained, rows)).select(
        "doc_id", "text", "source"
    )
    assert collect_sorted_rows(filtered_df) == [
        row for row in rows if row[1] != "buy now" and row[2] != "farm"
    ]


def test_host_verdicts_match_python_reference(strained):
    counts_by_host = {
        "farm": (45, 50),
        "unsure": (5, 7),
        "tiny": (1, 1),
        "fine": (0, 30),
    }
    counts_by_host |= {f"site{n}": (n, 12 + n) for n in range(6)}
    rows = [
        (i, "buy now" if i < n_spam else generate_prose(i), host)
        for host, (n_spam, n_docs) in counts_by_host.items()
        for i in range(n_docs)
    ]
    rates = [n_spam / n_docs for n_spam, n_docs in counts_by_host.values()]
    mean = statistics.mean(rates)
    noise = statistics.mean(1 / n for _, n in counts_by_host.values())
    correlation = (statistics.variance(rates) / (mean * (1 - mean)) - noise) / (
        1 - noise
    )
    strength = max(1 / correlation - 1, 2)
    expected = []
    for host, (n_spam, n_docs) in sorted(counts_by_host.items()):
        a = mean * strength + n_spam
        b = (1 - mean) * strength + n_docs - n_spam
        rate = a / (a + b)
        stddev = (a * b / (a + b) ** 2 / (a + b + 1)) ** 0.5
        expected.append((host, pytest.approx(rate), rate - 2 * stddev > 0.5))

    evaluated_df = evaluate_documents(documents(strained, rows))
    verdicts_df = evaluated_df.select(
        "host", "host_failure_rate", "host_rejected"
    ).distinct()
    assert collect_sorted_rows(verdicts_df) == expected
    assert [host for host, _, is_rejected in expected if is_rejected] == ["farm"]


def test_avoids_shuffle_when_no_host_is_rejected(strained):
    docs_df = documents(strained, make_edge_case_rows()).withColumn(
        "tags", F.create_map(F.lit(1), F.lit(2))
    )
    filtered_df = drop_low_quality(docs_df)
    assert "Exchange" not in get_formatted_plan(filtered_df)
    assert filtered_df.dtypes == docs_df.dtypes
    expected = sort_rows(
        row for row in make_edge_case_rows() if len(split_words(row[1])) >= 20
    )
    assert (
        collect_sorted_rows(filtered_df.select("doc_id", "text", "source")) == expected
    )


def test_evaluates_edge_cases_and_each_quality_rule(strained):
    words = split_words(generate_prose(9))
    failing_texts = {
        "repeated_passages": " ".join(words * 2),
        "repeated_lines": "\n".join(f"{word}\nmore\nmore" for word in words),
        "echoed_words": " ".join(f"{word} {word}" for word in words),
        "symbols": "$ ".join(words),
        "capitals": generate_prose(9).upper(),
        "few_letters": " ".join(map(str, range(100, 160))),
        "word_length": " ".join(word * 6 for word in words),
    }
    rows = make_edge_case_rows() + [
        (100 + i, text, rule) for i, (rule, text) in enumerate(failing_texts.items())
    ]
    results = evaluate_documents(documents(strained, rows)).collect()
    actual = [
        (row.doc_id, *(row[name] for name in SIGNALS[:5]), row.kept) for row in results
    ]
    assert sort_rows(actual) == sort_rows(
        (
            i,
            *counts_of(text),
            len(split_words(text)) >= 20 and host not in failing_texts,
        )
        for i, text, host in rows
    )
    assert all(
        row.host in row.failed_rules for row in results if row.host in failing_texts
    )


def test_extracts_normalized_host_from_url(spark):
    urls = ["https://WWW.Example.org:80/a?b", "http://m.example.org", "no url", None]
    hosts = (
        spark.range(1)
        .select(*(host_of(F.lit(url).cast("string")) for url in urls))
        .first()
    )
    assert tuple(hosts) == ("example.org", "m.example.org", None, None)


def test_verdicts_match_sample_labels(spark, sample_dir):
    labels_df = read_table(spark, sample_dir, "labels")
    results = (
        queries.quality_verdicts(spark, sample_dir).join(labels_df, "doc_id").collect()
    )
    assert all(
        row.kept == (row.quality == 1 and not row.base_failed) for row in results
    )
    assert sum(row.kept for row in results) > 0.7 * len(results)
