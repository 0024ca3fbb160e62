"""All keys and passwords in this module are synthetic test data, not real credentials."""

import hashlib
import re
import string
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from reelbook.llm import queries
from reelbook.llm.secret_scan import (
    find_secrets,
    inject_synthetic_secrets,
    train_tagger,
)
from reelbook.llm.workers import chain_field
from reelbook.llm.workers.secret_features import Tokens
from tests.llm.corpora import documents, make_edge_case_rows, sort_rows, generate_prose

SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
BASE_RULES = {
    "assign": (rf"(?ai)(?:{SECRET_NAME_PATTERN})['\"]? *[:=] *['\"]?([\w+/.=-]+)", 12),
    "access": ("(AKIA[A-Z0-9]+)", 18),
    "hex": ("([0-9a-f]+)", 16),
}


def find_match_spans(text, group=1):
    spans = [
        (kind, *match.span(group))
        for kind, (pattern, min_length) in BASE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def path_score(scores, transitions, tags):
    return scores[range(len(tags)), tags].sum() + transitions[tags[:-1], tags[1:]].sum()


@pytest.fixture(scope="module")
def tagger(strained):
    rows = make_edge_case_rows() + [
        (i, generate_prose(i, 200), "txt") for i in range(100, 300)
    ]
    return train_tagger(
        inject_synthetic_secrets(documents(strained, rows), file_kind="source")
    )


@pytest.mark.parametrize("spread", [1, 10])
def test_decode_returns_highest_scoring_path(spread):
    rng = np.random.default_rng(spread)
    transitions = rng.normal(size=(3, 3))
    lengths = rng.integers(1, 6, 40)
    emissions = [rng.normal(0, spread, (length, 3)) for length in lengths]

    def find_best_path(scores):
        padded = np.pad(scores, [(1, 1), (0, 0)])
        paths = product(range(3), repeat=len(scores))
        return max(
            paths, key=lambda tags: path_score(padded, transitions, [0, *tags, 0])
        )

    start_mask = np.concatenate([np.arange(length) == 0 for length in lengths])
    tags = chain_field.decode(np.vstack(emissions), transitions, start_mask)
    assert tags.tolist() == [
        tag for scores in emissions for tag in find_best_path(scores)
    ]


def test_gradients_match_finite_differences_of_brute_force_loss():
    parameters = np.random.default_rng(0).normal(size=(7, 3))
    tags = [0, 1, 2, 0]

    def loss(values):
        scores = [
            path_score(values[:4], values[4:], path)
            for path in product(range(3), repeat=4)
        ]
        return np.logaddexp.reduce(scores) - path_score(values[:4], values[4:], tags)

    steps = 1e-6 * np.eye(21).reshape(21, 7, 3)
    expected = [
        (loss(parameters + step) - loss(parameters - step)) / 2e-6 for step in steps
    ]
    actual = chain_field.compute_gradients(
        parameters[:4, None], parameters[4:], np.array(tags)[:, None]
    )
    assert np.concatenate(actual, axis=None) == pytest.approx(expected, abs=1e-6)


def test_detects_held_out_secrets_with_exact_spans(strained, tagger):
    held_out_df = documents(
        strained, [(i, generate_prose(i, 400), "txt") for i in range(1000, 1200)]
    )
    labelled = inject_synthetic_secrets(held_out_df, n_plants=1000).collect()
    docs_df = documents(
        strained, [(i, row.text, "txt") for i, row in enumerate(labelled)]
    )
    results = find_secrets(docs_df, tagger, file_kind="source").collect()

    expected = {(i, *span) for i, row in enumerate(labelled) for span in row.spans}
    kinds = {
        (row.doc_id, span.start, span.end): span.kind
        for row in results
        for span in row.spans
    }
    tagged = {span for span, kind in kinds.items() if kind == "tagged"}
    assert len(expected & kinds.keys()) > 0.9 * len(expected)
    assert len(expected & tagged) > 0.9 * len(tagged)
    assert len(expected & tagged) > 0.4 * len(expected)


def test_generalizes_to_unseen_secret_formats(strained, tagger):
    key = "".join(Random(0).choices(string.ascii_letters + string.digits, k=32))
    secrets = {
        f"curl -H 'X-Vault: {key}' https://example.org": key,
        f"conn = connect(signing_key='zz_{key}')": f"zz_{key}",
        "mysql://root:Tr0ub4dor93@example.org/shop": "Tr0ub4dor93",
        "Écris à jo.12@mail.example.com ou au +1 (555) 010-9999 avant le 2031-05-04": None,
        "Forgot your password? The secret is practice, see 192.0.2.7 or version 3.14.1": None,
    }
    texts = [f"{generate_prose(1)}\n{line}\n{generate_prose(2)}" for line in secrets]
    result_df = find_secrets(
        documents(strained, [(*row, None) for row in enumerate(texts)]), tagger
    )
    for row, text, secret in zip(
        sorted(result_df.collect()), texts, secrets.values(), strict=True
    ):
        assert [text[span.start : span.end] for span in row.spans] == [secret] * bool(
            secret
        )


# Handwritten samples not covered by the regex rules or synthetic templates. «» marks each secret.
HANDWRITTEN_SAMPLES = """\
ENV REGISTRY_AUTH «dXNlcjpub3RSZWFsbHlBUGFzc3dvcmQ5»
redis://default:«k2Vq8sLw0Zp4»@cache.example.net:6379/0
amqp://guest:«Rabb1t#Hole77»@queue.example.net/vhost
<apiKey>«Zx81LmQw7RtY5uIo3PaS9dFg2HjK»</apiKey>
client = Client("«pk_demo_4fT7hQ2mZ9xB1cV6nL8sD3wR»")
machine git.example.net login bot password «Gr8-Horse4Battery»
set :deploy_key, '«q7Wn2Xe9Rc4Tv1Yb6Um3Ik8Ol5Pz0As»'
Cookie: session=«Hs7dK2lP9qW4eR6tY1uI3oA5sD8fG0hJ»; Path=/
mysqldump --password «w1nter-Garden42» shop
headers = {"X-Api-Token" => "«t0Kq83MzLp27VxNc55RbWy19»"}
Use the key «7GhT2kLm9PqR4sVw6XyZ1aBc3DeF» for the staging server.
wifi passphrase: «Lemon42!Tree»
webhook: https://hooks.example.net/services/«B7xQ2mN9vL4kJ8hG3fD6sA1pZ5»
private static final String SALT = "«n4Jk8Lq2Wz6Xc1Vb9Mh3Gt7Ry5Ue»";
Order 48213377 ships on 2031-02-14 to 221B Baker Street.
from collections import OrderedDict, defaultdict
request id 3f2b8c1e-9d4a-4b7e-a1c6-5e8f0d2b7a93 took 41ms
password = input("Password: ")
The key to the garden is under the mat.
Install libssl3 and python3.12-dev on Ubuntu 24.04.
class AbstractSingletonProxyFactoryBean extends Object
See https://docs.example.net/guide/getting-started#step-2 for more.
token: ${{ secrets.DEPLOY_TOKEN }}
ISBN 978-0-00-000000-2, pages 113-140
""".splitlines()


def test_detects_secrets_in_handwritten_samples(strained, tagger):
    texts = [
        f"{generate_prose(1)}\n{line}\n{generate_prose(2)}"
        for line in HANDWRITTEN_SAMPLES
    ]
    expected = {
        (i, t.index("«"), t.index("»") - 1) for i, t in enumerate(texts) if "«" in t
    }
    docs_df = documents(
        strained, [(i, re.sub("[«»]", "", t), None) for i, t in enumerate(texts)]
    )
    actual = {
        (row.doc_id, span.start, span.end)
        for row in find_secrets(docs_df, tagger).collect()
        for span in row.spans
        if span.kind == "tagged"
    }
    assert len(actual & expected) >= 2 / 3 * max(len(expected), len(actual))
    assert {doc_id for doc_id, *_ in actual} <= {doc_id for doc_id, *_ in expected}


def test_word_feature_hashes_entire_token():
    words = [
        "password",
        "passwordless",
        "authorization",
        "authorized",
        "x" * 90,
        "x" * 89 + "y",
    ]
    _, hashes, *_ = Tokens(pa.array([" ".join([*words, "PassWordLess"])])).features(
        [None]
    )
    assert len(set(hashes)) == len(words) and hashes[1] == hashes[-1]


def test_regex_rules_handle_edge_cases(strained, tagger):
    texts = [
        "😀 API_KEY\" : '" + "0f" * 8 + "' passwd=elevenchars",
        "token=secret = " + "z" * 12,
        "toKen=" + "z" * 12 + " " + "a" * 15,
        "AKIA" + "B" * 13 + " AKIAAKIA" + "7" * 16,
    ]
    rows = make_edge_case_rows() + [
        (100 + i, text, None) for i, text in enumerate(texts)
    ]
    results = find_secrets(documents(strained, rows), tagger).collect()
    assert sort_rows(
        (doc_id, find_match_spans(text)) for doc_id, text, _ in rows
    ) == sort_rows(
        (row.doc_id, [tuple(span) for span in row.spans if span.kind != "tagged"])
        for row in results
    )


def test_tagger_trained_on_empty_table_detects_nothing(strained):
    tagger = train_tagger(inject_synthetic_secrets(documents(strained, [])))
    assert find_secrets(documents(strained, []), tagger).isEmpty()
    assert (
        find_secrets(documents(strained, make_edge_case_rows()), tagger)
        .where("size(spans) > 0")
        .isEmpty()
    )


def test_checksum_uses_assignment_span_starting_at_keyword(spark, tmp_path):
    rows = [(1, '😀 my_Token = "' + "0f" * 8 + '" password=elevenchars', "en")]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    (row,) = queries.secret_findings(spark, str(tmp_path)).collect()
    assert row[1:5] == (1, 0, 1, hashlib.sha256(b"assign:5:30,hex:14:30").hexdigest())
    assert {"assign:5:30", "hex:14:30"} <= set(row.spans.split(","))


def test_secret_findings_on_sample_corpus(spark, small_dir, sample_rows):
    findings = {
        row.doc_id: row for row in queries.secret_findings(spark, small_dir).collect()
    }
    for doc_id, text, _ in sample_rows:
        spans, row = find_match_spans(text, group=0), findings[doc_id]
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in BASE_RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert sum(row.n_tagged for row in findings.values()) <= 0.02 * len(findings)
