import pickle
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from reelbook.llm import queries
from reelbook.llm.token_counts import count_tokens
from reelbook.llm.token_files import (
    TokenFile,
    TokenFolder,
    read_token_files,
    write_token_files,
)
from reelbook.llm.vocabulary import load_tokenizer
from reelbook.llm.workers import tokenizing
from reelbook.llm.workers.merging import MergeTable, TokenCounter, build_merge_tables
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import documents, make_edge_case_rows, sort_rows

TEXT_FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "'s",
    " ",
    "\n",
    "aaaaaaa",
    "Σ",
    "́",
    "\xa0",
    "…",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=8)).map("".join),
    max_size=6,
)


def get_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def counter(tokenizer):
    return TokenCounter(tokenizer, MergeTable(**build_merge_tables(tokenizer)))


@settings(max_examples=150)
@given(texts=TEXTS)
def test_per_word_tokenization_matches_full_text_tokenization(
    tokenizer, counter, texts
):
    expected = [get_token_ids(tokenizer, text) for text in texts]
    assert counter.count(texts) == list(map(len, expected))
    encoder = tokenizing.TextEncoder(tokenizer, {}, np.dtype("<u2"))
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, offsets[1:])[:-1]] == expected


def test_full_cache_does_not_affect_results(monkeypatch):
    monkeypatch.setattr(tokenizing, "_MOST_REMEMBERED", 4)
    cache = {}
    words = ["x" * length for length in range(1, 60)]
    for _ in range(2):
        actual = tokenizing.get_or_compute(
            cache, pa.array(words), lambda misses: list(map(len, misses))
        )
        assert actual == list(range(1, 60)) and 0 < len(cache) <= 4


def test_handles_merges_that_create_higher_priority_pairs():
    vocabulary = {token: i for i, token in enumerate(["a", "b", "ab", "aba", "abab"])}
    tokenizer = Tokenizer(
        models.BPE(vocabulary, [("ab", "a"), ("a", "b"), ("ab", "ab")])
    )
    texts = ["abab", "ababab", "a?b", "b" * 5, "ab" * 20]
    counts = TokenCounter(tokenizer, MergeTable(**build_merge_tables(tokenizer))).count(
        texts
    )
    assert counts == [len(get_token_ids(tokenizer, text)) for text in texts]


def test_rejects_non_bpe_tokenizer():
    with pytest.raises(ValueError, match="plain BPE"):
        build_merge_tables(Tokenizer(models.WordLevel({"a": 0}, "a")))


def test_count_tokens_handles_edge_cases(strained, tokenizer):
    rows = [*make_edge_case_rows(), (9, "abc" * 20_000, "a")]
    expected = [
        (i, len((t or "").encode()), len(get_token_ids(tokenizer, t)))
        for i, t, _ in rows
    ]
    assert collect_sorted_rows(
        count_tokens(documents(strained, rows), tokenizer)
    ) == sort_rows(expected)


def test_token_files_round_trip_with_zero_copy_reads(strained, tokenizer, tmp_path):
    rows = make_edge_case_rows()
    output = str(tmp_path / "token files")
    docs_df = documents(strained, rows)
    manifest_df = write_token_files(
        docs_df, output, tokenizer, end_id=1, sequence_length=16
    )
    Path(output, "part-000000-of-a-lost-task.arrows").write_bytes(b"cut off")

    results = read_token_files(strained, output).orderBy("start").collect()
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in results]
    expected = sort_rows(
        (i, [*get_token_ids(tokenizer, text), 1]) for i, text, _ in rows
    )
    assert sort_rows(actual) == expected
    assert [i for i, _ in actual] == [i for i, _ in expected]
    assert [row.start for row in results] == [
        0,
        *accumulate(len(ids) for _, ids in actual),
    ][:-1]

    all_ids = []
    n_sequences = 0
    entries = manifest_df.orderBy("file_no").collect()
    assert len(entries) > 1
    for entry in entries:
        assert (entry.first_token, entry.first_sequence) == (len(all_ids), n_sequences)
        allocated_before = pa.total_allocated_bytes()
        file = TokenFile(f"{output}/{entry.file}")
        sequences = [file[index] for index in range(len(file))]
        assert pa.total_allocated_bytes() <= allocated_before
        assert {(len(ids), len(mask)) for ids, mask in sequences} == {(16, 16)}
        all_ids += [i for ids, mask in sequences for i in ids[mask.to_pylist()]]
        n_sequences += len(file)
    assert all_ids == [i for _, ids in actual for i in ids]

    folder = pickle.loads(pickle.dumps(TokenFolder(output)))
    assert len(folder) == n_sequences
    assert [i for ids, mask in folder for i in ids[mask.to_pylist()]] == all_ids
    assert folder[-1][0].tolist() == sequences[-1][0].tolist()

    with pytest.raises(FileExistsError):
        write_token_files(docs_df, output, tokenizer, end_id=1)


def test_empty_input_produces_empty_output(strained, output):
    docs_df = documents(strained, [])
    tokenizer = load_tokenizer(queries.TOKENIZER)
    assert count_tokens(docs_df, tokenizer).isEmpty()
    assert write_token_files(docs_df, output, tokenizer, end_id=1).isEmpty()
    assert read_token_files(strained, output).isEmpty()
    assert list(TokenFolder(output)) == []


def test_token_counts_and_index_on_sample_corpus(spark, small_dir, sample_rows):
    tokenizer = load_tokenizer(queries.TOKENIZER)
    expected_counts = []
    expected_index = []
    offset = 0
    for doc_id, text, _ in sorted(sample_rows):
        ids = np.array([*get_token_ids(tokenizer, text), 1], "<u4")
        expected_counts.append(
            (doc_id, len(text.encode()), len(ids) - 1, len(ids) > 2049)
        )
        expected_index.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert (
        collect_sorted_rows(queries.document_token_counts(spark, small_dir))
        == expected_counts
    )
    assert (
        collect_sorted_rows(queries.token_file_index(spark, small_dir))
        == expected_index
    )


def test_distributes_duplicate_rows_across_write_tasks(strained, tokenizer, output):
    duplicates_df = strained.range(0, 600, 1, 6).selectExpr(
        "1 as doc_id", "'the same' as text"
    )
    manifest = write_token_files(duplicates_df, output, tokenizer, end_id=1).collect()
    assert sum(row.n_documents for row in manifest) == 600
    assert max(row.n_documents for row in manifest) <= 400
