from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from reelbook.workspace import keep
from tests.llm.corpora import documents, make_edge_case_rows, generate_prose


def test_each_stage_consumes_previous_stage_output(strained, tmp_path):
    benchmark_text = generate_prose(50, 25)
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )
    clean_rows = [(i, generate_prose(i, 150), "abc"[i % 3]) for i in range(100, 130)]
    dirty_rows = [
        (200, generate_prose(100, 150) + " again", "b"),
        (201, f"{generate_prose(51)} {benchmark_text}", "a"),
    ]
    docs = documents(strained, make_edge_case_rows() + clean_rows + dirty_rows)
    columns, counts = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = keep(stage(strained, docs, str(tmp_path)))
        counts.append(Counter(row.doc_id for row in docs.select("doc_id").collect()))

    filtered, deduplicated, decontaminated, mixed, sharded = counts
    assert filtered == Counter([1, 1, 2, None, 7, 7, 2**62, 200, 201, *range(100, 130)])
    assert deduplicated == filtered - Counter([1, 2, 200])
    assert decontaminated == deduplicated - Counter([201])
    assert mixed != decontaminated
    assert all(count <= 3 * decontaminated[doc_id] for doc_id, count in mixed.items())
    assert sharded == mixed
    assert docs.select("shard", "slot").distinct().count() == mixed.total()


def test_empty_tables(strained, tmp_path):
    documents(strained, []).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark = strained.createDataFrame([], "item_id long, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    result = corpus_pipeline.run(strained, str(tmp_path))
    assert result.isEmpty() and {"doc_id", "text", "shard", "slot"} <= set(
        result.columns
    )
