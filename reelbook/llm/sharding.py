"""Build size-balanced shards with longest-processing-time scheduling (Graham, 1969).

Groups of rows that must be co-located are assigned, largest first, to the least-loaded shard.
Groups of equal size are interchangeable, so the heap-based scheduler only reads a histogram of
group sizes and outputs a quota per size and shard. There are fewer than sqrt(2 * total size)
distinct sizes, and they are streamed through the scheduler. Groups and rows stay distributed.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelbook.llm.corpus import hash_key, doc_id, pack_rows, sanitize_text
from reelbook.llm.workers.loads import schedule_sizes
from reelbook.operators.joins import anti_join, lookup
from reelbook.operators.sequences import Sequences, count_before, sum_before
from reelbook.settings import BLOCK_ROWS
from reelbook.workspace import keep, materialize_with_cleanup

_ADDED_COLUMNS = ("size", "shard", "slot")


def assign_shards(
    docs: DataFrame, n_shards: int, *, group: str = "text", size: Column | None = None
) -> DataFrame:
    """Add `size`, `shard` and `slot` (a contiguous 0-based index within the shard) to each row.

    Rows with the same value in the `group` column share a shard; null is treated as empty. `size`
    is at least 1 and defaults to the text's UTF-8 byte length plus 1. Shard sizes differ by at most
    the size of the largest group. Ties are broken by hash, so results are deterministic and slots
    are in pseudo-random order. Duplicate rows get consecutive slots. Existing columns with the
    same name as an added column are replaced.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    size = F.octet_length(sanitize_text()) + 1 if size is None else size
    packed = pack_rows(
        docs,
        member=F.struct(hash_key(sanitize_text(group)).alias("group"), doc_id()),
        size=F.greatest(size.cast("long"), F.lit(1)),
    )
    member_slots = materialize_with_cleanup(
        docs.sparkSession, lambda: _assign_member_slots(packed.drop("row"), n_shards)
    )
    assigned = _number_duplicates(packed, member_slots).withColumn(
        "slot", F.expr("first_slot + repeat_no")
    )
    passthrough_cols = (
        name for name in docs.columns if name.lower() not in _ADDED_COLUMNS
    )
    return assigned.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), *_ADDED_COLUMNS
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` to new Parquet partition directories named `shard=N`.

    Multiple tasks write each shard. Reading its files in name order yields rows in slot order.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _assign_member_slots(df: DataFrame, n_shards: int) -> DataFrame:
    """Return `shard`, `n_rows` and `first_slot` for each `member`, a (group, doc_id) pair."""
    members = keep(
        df.groupBy("member")
        .agg(F.sum("size").alias("size"), F.count("*").alias("n_rows"))
        .withColumn("group", F.col("member.group"))
    )
    groups = members.groupBy("group").agg(F.sum("size").alias("group_size"))
    member_shards = lookup(
        members, _assign_group_shards(groups, n_shards), ["group"]
    ).select("member", "n_rows", "shard", F.xxhash64("member").alias("lot"))
    by_shard = Sequences.by_range(member_shards, ["shard"], ["lot", "member"])
    member_slots = by_shard.scan(first_slot=sum_before(F.col("n_rows"))).rows
    return member_slots.select("member", "shard", "n_rows", "first_slot")


def _number_duplicates(df: DataFrame, member_slots: DataFrame) -> DataFrame:
    """Join rows to `member_slots` and add `repeat_no`, a 0-based row number within each member.

    Skewed members with more rows than a block (e.g. due to missing ids) are numbered across
    multiple tasks.
    """
    repeat_no = F.row_number().over(Window.partitionBy("member").orderBy("size")) - 1
    skewed_members = member_slots.where(F.col("n_rows") > BLOCK_ROWS.of(df))
    if skewed_members.isEmpty():
        return df.join(member_slots, "member").withColumn("repeat_no", repeat_no)

    non_skewed_df = anti_join(df, skewed_members, ["member"]).join(
        member_slots, "member"
    )
    skewed_df = lookup(df, skewed_members, ["member"]).withColumn(
        "row_no", F.monotonically_increasing_id()
    )
    by_member = Sequences.by_range(keep(skewed_df), ["member"], ["size", "row_no"])
    numbered = by_member.scan(repeat_no=count_before()).rows.drop("row_no")
    return non_skewed_df.withColumn("repeat_no", repeat_no).unionByName(numbered)


def _assign_group_shards(groups: DataFrame, n_shards: int) -> DataFrame:
    """Assign each `group` to a `shard`."""
    by_size = Sequences.by_range(groups, ["group_size"], ["group"])
    histogram = by_size.rows.groupBy("group_size").count()
    largest_first = histogram.repartition(1).sortWithinPartitions(F.desc("group_size"))
    quotas = largest_first.mapInArrow(
        partial(schedule_sizes, n_shards),
        "group_size long, shard long, first_rank long, n_groups long",
    )
    candidates = lookup(
        by_size.scan(rank=count_before()).rows, keep(quotas), ["group_size"]
    )
    assignments = candidates.where(
        "rank between first_rank and first_rank + n_groups - 1"
    )
    return assignments.select("group", F.col("shard").cast("int"))
