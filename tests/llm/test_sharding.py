import heapq
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelbook.llm import queries
from reelbook.llm.sharding import assign_shards, write_shards
from reelbook.llm.workers.loads import ShardLoads
from tests.llm.corpora import documents, make_edge_case_rows, sort_rows, generate_prose


def reference_shard_loads(sizes, n_shards):
    heap = [(0, shard) for shard in range(n_shards)]
    for size in sorted(sizes, reverse=True):
        heapq.heapreplace(heap, (heap[0][0] + size, heap[0][1]))
    return Counter({shard: load for load, shard in heap})


def assert_valid_shard_assignment(rows, get_group_key, n_shards):
    group_sizes = Counter()
    loads = Counter()
    shards = defaultdict(set)
    slots = defaultdict(list)
    for row in rows:
        group_sizes[get_group_key(row)] += row.size
        loads[row.shard] += row.size
        shards[get_group_key(row)].add(row.shard)
        slots[row.shard].append(row.slot)
    assert loads == reference_shard_loads(group_sizes.values(), n_shards)
    assert all(len(assigned) == 1 for assigned in shards.values())
    assert all(
        sorted(assigned) == list(range(len(assigned))) for assigned in slots.values()
    )


@given(
    st.dictionaries(st.integers(1, 900), st.integers(1, 400), max_size=6),
    st.integers(1, 5),
)
def test_bulk_assignment_matches_sequential_assignment(histogram, n_shards):
    shards, loads = ShardLoads(n_shards), Counter()
    for size in sorted(histogram, reverse=True):
        for shard, count in shards.place(size, histogram[size]).items():
            loads[shard] += size * count
    assert loads == reference_shard_loads(Counter(histogram).elements(), n_shards)


def test_handles_edge_cases_ties_and_skewed_group(strained):
    rows = make_edge_case_rows() + [
        (100 + i, f"{i:05}" if i % 3 else "same", "a") for i in range(400)
    ]
    docs_df = documents(strained, rows)
    sharded = assign_shards(docs_df, 3).collect()
    assert_valid_shard_assignment(sharded, lambda row: row.text or "", 3)
    assert sort_rows((*row[:3], row.size, row.member) for row in sharded) == sort_rows(
        (*row, len((row[1] or "").encode()) + 1, "extra") for row in rows
    )
    assert sort_rows(assign_shards(docs_df.repartition(5), 3).collect()) == sort_rows(
        sharded
    )


def test_distributes_duplicate_rows_across_partitions(strained):
    rows = [(None, "same", "a")] * 900 + [
        (i, generate_prose(i), "a") for i in range(30)
    ]
    sharded = assign_shards(documents(strained, rows), 3)
    sharded = sharded.withColumn("task", F.spark_partition_id()).collect()
    assert len(sharded) == len(rows)
    assert_valid_shard_assignment(sharded, lambda row: row.text, 3)
    assert len({row.task for row in sharded if row.text == "same"}) > 1


def test_shards_grouped_by_source_are_written_in_slot_order(strained, output):
    rows = [(i, generate_prose(i, i), f"source{i % 11}") for i in range(90)]
    sharded_df = assign_shards(documents(strained, rows), 4, group="source")
    write_shards(sharded_df, output)
    assert_valid_shard_assignment(
        strained.read.parquet(output).collect(), lambda row: row.source, 4
    )
    for shard in range(4):
        files = sorted(Path(output, f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots))) != []


def test_shard_assignments_on_sample_corpus(spark, small_dir, sample_rows):
    texts = {doc_id: text for doc_id, text, _ in sample_rows}
    sharded = queries.shard_assignments(spark, small_dir).collect()
    assert_valid_shard_assignment(sharded, lambda row: texts[row.doc_id], 8)
    checksums = {doc_id: zlib.crc32(text.encode()) for doc_id, text in texts.items()}
    assert {row.doc_id: row.text_crc32 for row in sharded} == checksums
