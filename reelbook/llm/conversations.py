"""Minimum-cost repair of conversation structure using iterative-deepening A*.

A conversation is well formed if it is empty or if, after at most one system turn, user and
assistant turns alternate and end with the assistant. Roles are identified by their first letter.
Edits keep a row (`K`), switch its role (`R`), delete it (`D`) or insert an empty row (`I`).

The search uses only roles and faults, so no text leaves the JVM. It processes one *block* of rows
at a time, and nearly all conversations fit in one block. For longer ones, each block is first
solved for every pair of states and becomes one step in a higher-level search, recursively. The
entry and goal states of each block are then propagated back down. This produces the same edits as
a single search, without any task holding more than one block of a conversation.
"""

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from reelbook.functions.numbers import quotient
from reelbook.functions.text import collect_in_order
from reelbook.llm.corpus import hash_key, map_texts
from reelbook.llm.workers import edit_search, repair_audits
from reelbook.llm.workers.edit_search import DELETE, END, INSERT, KEEP, START, EditCosts
from reelbook.operators.joins import semi_join, anti_join, lookup, null_safe
from reelbook.operators.sequences import Sequences, count_before
from reelbook.settings import BLOCK_ROWS
from reelbook.workspace import keep

# Search time is quadratic in block length, so blocks are smaller here than in other operators.
_MAX_BLOCK_SIZE = 32

_ORDER_COLUMNS = ["turn", "role", "text"]
_BLOCK_KEYS = ["conversation", "block_no"]
_STATES_SCHEMA = "array<struct<entry: int, goal: int>>"
_EDITS_SCHEMA = (
    "array<struct<row_no: int, step: int, edit: string, new_role: string, cost: long>>"
)


def plan_repairs(turns: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """Return the minimum-cost edits, one per row, for turns with `conv_id`, `turn`, `role`, `text`.

    Each edit has its row's zero-based `position` in the conversation and a `step` that orders it
    among adjacent insertions. The output also includes the row's columns, its `fault`, the `edit`,
    the `new_role` (null for deletions) and the `cost`. Insertions have a null turn and role and
    empty text. Ties in cost are broken by the ASCII order of the edit codes.

    A row's fault is the first that applies: `blank` if it has only ASCII whitespace, `duplicate`
    if an earlier row has the same role and text, `truncated` if it does not end in `.`, `!` or `?`.
    Blank and duplicate rows, including fully identical rows, are always deleted.

    A null role or text is treated as a single space, and null IDs form one conversation. Null
    turns sort first, with ties on turn broken by role and text. Other columns are ignored, and
    empty input produces no edits. Conversations and texts may have any length.
    """
    rows = turns.select(
        null_safe("conv_id").alias("conversation"),
        F.col("turn").cast("long").alias("turn"),
        *(
            F.coalesce(F.make_valid_utf8(name), F.lit(" ")).alias(name)
            for name in ("role", "text")
        ),
    )
    block_size = min(max(BLOCK_ROWS.of(turns), 2), _MAX_BLOCK_SIZE)
    parse_row = partial(edit_search.row_layer, costs)

    long_convs = keep(
        rows.groupBy("conversation").count().where(F.col("count") > block_size)
    )
    short_conv_rows = _add_positions_short(
        anti_join(rows, long_convs, ["conversation"])
    )
    blocks = _add_terminal_states(_group_into_blocks(short_conv_rows, block_size))
    if max_turns := long_convs.agg(F.max("count")).first()[0]:
        long_blocks = keep(
            _group_into_blocks(
                _add_positions_long(semi_join(rows, long_convs, ["conversation"])),
                block_size,
            )
        )
        states = _compute_block_states(
            long_blocks.drop("rows"),
            parse_row,
            (max_turns - 1) // block_size,
            block_size,
        )
        blocks = blocks.unionByName(long_blocks.join(states, _BLOCK_KEYS))
    return _compute_edits(blocks, parse_row)


def repair_conversations(turns: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """Apply `plan_repairs` and return each remaining row's `role` and `text`, with `position` and
    `step` as sort keys. A conversation yields no rows if deleting it is the cheapest repair.
    """
    retained = plan_repairs(turns, costs).where(F.col("edit") != DELETE)
    return retained.select(
        "conv_id", "position", "step", "turn", F.col("new_role").alias("role"), "text"
    )


def audit_repairs(edits: DataFrame) -> DataFrame:
    """Aggregate the output of `plan_repairs` into one row per conversation.

    Counts skipped turn numbers (`gaps`), rows with each fault, and invalid role transitions between
    adjacent rows (`illegal`). `cost` is the total edit cost, `audit` is the sequence of edit codes,
    and `repaired_sha256` is the checksum of the repaired `role:text` lines. The checksum cannot be
    computed in parallel, so each conversation is streamed row by row through a single task.
    """
    counts_ddl = ", ".join(f"{name} long" for name in repair_audits.COUNTS)
    metrics_schema = StructType.fromDDL(
        f"{counts_ddl}, audit string, repaired_sha256 string"
    )
    schema = StructType([edits.schema["conv_id"], *metrics_schema])
    sorted_edits = edits.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position", "step"
    )
    audit_func = partial(repair_audits.audit_batches, to_arrow_schema(schema))
    return map_texts(sorted_edits.drop("position", "step"), audit_func, schema)


def _add_positions_short(rows: DataFrame) -> DataFrame:
    """Add each row's `position` and the `first_position` at which its role and text occur."""
    position = (
        F.row_number().over(Window.partitionBy("conversation").orderBy(*_ORDER_COLUMNS))
        - 1
    )
    first_position = F.min("position").over(
        Window.partitionBy("conversation", "role", "text")
    )
    indexed = rows.withColumn("position", position.cast("long"))
    return indexed.withColumn("first_position", first_position)


def _add_positions_long(rows: DataFrame) -> DataFrame:
    """Add positions like `_add_positions_short`, distributing each conversation across tasks."""
    rows_with_ids = keep(rows.withColumn("row_id", F.monotonically_increasing_id()))
    sequences = Sequences.by_range(
        rows_with_ids, ["conversation"], [*_ORDER_COLUMNS, "row_id"]
    )
    indexed = sequences.scan(position=count_before()).rows
    indexed = keep(
        indexed.withColumn("said", F.struct("role", hash_key(F.col("text"))))
    )
    first_positions = indexed.groupBy("conversation", "said").agg(
        F.min("position").alias("first_position")
    )
    return lookup(indexed, first_positions, ["conversation", "said"])


def _group_into_blocks(indexed: DataFrame, block_size: int) -> DataFrame:
    """Group turns into blocks with sorted `rows` and each row's fault and role code in `layers`."""
    last_char = F.substring(F.btrim("text", F.lit(" \t\n\v\f\r")), -1, 1)
    fault = (
        F.when(last_char == "", edit_search.BLANK)
        .when(F.expr("position > first_position"), edit_search.DUPLICATE)
        .when(~last_char.isin(*".!?"), edit_search.TRUNCATED)
    )
    row = F.struct("position", *_ORDER_COLUMNS, fault.alias("fault"))
    block_no = quotient(F.col("position"), block_size).alias("block_no")
    blocks = indexed.groupBy("conversation", block_no).agg(
        F.sort_array(F.collect_list(row)).alias("rows")
    )
    layers_sql = "transform(rows, row -> concat(coalesce(row.fault, ''), ':', left(row.role, 1)))"
    return blocks.withColumn("layers", F.expr(layers_sql))


def _add_terminal_states(blocks: DataFrame) -> DataFrame:
    return blocks.withColumns({"entry": F.lit(START), "goal": F.lit(END)})


def _compute_block_states(
    blocks: DataFrame, parse_layer: Callable, max_block_no: int, block_size: int
) -> DataFrame:
    """Recursively compute each block's `entry` and `goal` states on the minimum-cost repair path.
    `max_block_no` is the highest block number in `blocks`."""
    if max_block_no == 0:
        return _add_terminal_states(blocks.select(*_BLOCK_KEYS))
    block_no = F.col("block_no")
    summaries = blocks.withColumn(
        "layer", _search_column(edit_search.summarize, parse_layer, "string")
    )
    parents = summaries.groupBy(
        "conversation", quotient(block_no, block_size).alias("block_no")
    )
    parents = keep(
        parents.agg(collect_in_order(F.col("layer"), block_no).alias("layers"))
    )

    parse_block = edit_search.block_layer
    parent_states = parents.join(
        _compute_block_states(
            parents, parse_block, max_block_no // block_size, block_size
        ),
        _BLOCK_KEYS,
    )
    states = _search_column(
        edit_search.states_between, parse_block, _STATES_SCHEMA, "entry", "goal"
    )
    child_states = parent_states.select(
        *_BLOCK_KEYS, F.posexplode(states).alias("place", "states")
    )
    child_states = child_states.withColumn(
        "block_no", block_no * block_size + F.col("place")
    )
    return keep(child_states.select(*_BLOCK_KEYS, "states.*"))


def _compute_edits(blocks: DataFrame, parse_row: Callable) -> DataFrame:
    edits = _search_column(
        edit_search.edits_between, parse_row, _EDITS_SCHEMA, "entry", "goal"
    )
    edit = F.col("edit")
    row = F.get("rows", F.col("row_no"))
    source_row = F.when(edit != INSERT, row)
    return blocks.select("conversation", "rows", F.inline(edits)).select(
        F.col("conversation.value").alias("conv_id"),
        row["position"].alias("position"),
        "step",
        source_row["turn"].alias("turn"),
        source_row["role"].alias("role"),
        F.coalesce(source_row["text"], F.lit("")).alias("text"),
        source_row["fault"].alias("fault"),
        edit,
        F.when(edit == KEEP, row["role"])
        .otherwise(F.col("new_role"))
        .alias("new_role"),
        "cost",
    )


def _search_column(
    search_func: Callable, parse_layer: Callable, result_ddl: str, *arg_columns: str
) -> Column:
    """Apply `search_func` to the `layers` column and `arg_columns` as an Arrow UDF."""
    result_type = DataType.fromDDL(result_ddl)
    batch_func = partial(
        edit_search.answer_batches, search_func, parse_layer, to_arrow_type(result_type)
    )

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return batch_func(batches)

    # Mark the UDF nondeterministic so Spark cannot inline it into filters and evaluate it twice.
    return F.arrow_udf(search, result_type).asNondeterministic()(
        F.struct("layers", *arg_columns)
    )
