"""Tests for conversation auditing and repair. All chat turns are synthetic."""

import hashlib
import heapq
import re
from collections import Counter, defaultdict
from itertools import pairwise, product
from random import Random

import pytest
from pyspark.sql import functions as F

from reelbook.llm.conversations import audit_repairs, plan_repairs, repair_conversations
from reelbook.llm.queries import conversation_audits
from reelbook.llm.workers.edit_search import (
    END,
    START,
    EditCosts,
    IdaStarSearch,
    row_layer,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import sort_rows

CHEAP_INSERTIONS = EditCosts(rerole=2, delete=2, insert=1, truncated=1)


def find_min_cost_repair(rows, costs):
    """Run uniform-cost search over (role, text, fault) rows and return (cost, edits, lines)."""
    queue, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, pos, initials, lines = heapq.heappop(queue)
        if (pos, initials[-1:]) in visited or not re.fullmatch("s?(ua)*u?", initials):
            continue
        visited.add((pos, initials[-1:]))
        if pos == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, edits, lines
        options = [("I", costs.insert, role, "") for role in ("user", "assistant")]
        for role, text, fault in rows[pos : pos + 1]:
            heapq.heappush(
                queue, (cost + costs.delete, f"{edits}D", pos + 1, initials, lines)
            )
            if fault in ("", "truncated"):
                penalty = costs.truncated * bool(fault)
                options.append(("K", penalty, role, text))
                options += [
                    ("R", costs.rerole + penalty, new_role, text)
                    for new_role in ("user", "assistant")
                ]
        for op, op_cost, role, text in options:
            next_state = cost + op_cost, edits + op, pos + (op != "I")
            next_output = initials + (role or "?")[0], (*lines, f"{role}:{text}")
            heapq.heappush(queue, (*next_state, *next_output))


def reference_audit(turns, costs=EditCosts()):
    filled = [
        (turn, *(" " if value is None else value for value in fields))
        for turn, *fields in turns
    ]
    rows = []
    for _, role, text in sort_rows(filled):
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        is_duplicate = any(row[:2] == (role, text) for row in rows)
        faults = {
            "blank": not last_char,
            "duplicate": is_duplicate,
            "truncated": last_char not in ".!?",
            "": True,
        }
        rows.append(
            (role, text, next(name for name, applies in faults.items() if applies))
        )
    turn_numbers = {turn for turn, *_ in turns if turn is not None}
    faults, (cost, edits, lines) = Counter(
        row[2] for row in rows
    ), find_min_cost_repair(rows, costs)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *(faults[name] for name in ("blank", "duplicate", "truncated")),
        sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)),
        cost,
        edits,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def table(spark, rows):
    turns = spark.createDataFrame(
        rows, "conv_id long, turn int, role string, text string"
    )
    conflicting_columns = (
        "conversation position fault rows layers cost edit count found".split()
    )
    return turns.coalesce(2).withColumns(
        dict.fromkeys(conflicting_columns, F.lit("extra"))
    )


def generate_turns(seed, n_turns):
    rng = Random(seed)
    roles = (
        ["user"] * 5 + ["assistant"] * 5 + ["system", "sys", "tool", "User", "", None]
    )
    texts = ["Again.", "cut off", "", " \n", None, "Fine!\t", "Ends in "]
    return [
        (
            rng.choice([None, *range(2 * n_turns)]),
            rng.choice(roles),
            rng.choice(texts) if rng.random() < 0.3 else f"Turn {i}?",
        )
        for i in range(n_turns)
    ]


@pytest.mark.parametrize("costs", [EditCosts(), CHEAP_INSERTIONS])
def test_finds_first_min_cost_repair_for_all_short_conversations(costs):
    row_types = [(role, "", fault) for role in "suat" for fault in ("", "truncated")]
    row_types.append(("u", "", "blank"))
    layers = {row: row_layer(costs, f"{row[2]}:{row[0]}") for row in row_types}
    for rows in (rows for n in range(1, 5) for rows in product(row_types, repeat=n)):
        path = IdaStarSearch([layers[row] for row in rows], END).path_from(START)
        actual = sum(move.cost for move in path), "".join(move.letters for move in path)
        assert actual == find_min_cost_repair(rows, costs)[:2]


def test_memoized_failures_keep_search_polynomial():
    class CountingSearch(IdaStarSearch):
        n_visits = 0

        def _descend(self, *args):
            self.n_visits += 1
            return super()._descend(*args)

    search = CountingSearch([row_layer(EditCosts(), ":u")] * 61, END)
    assert "".join(move.letters for move in search.path_from(START)) == "D" + "KR" * 30
    assert search.n_visits < 2 * 61**2


def test_repair_and_audit_match_hand_computed_example(spark):
    conversation = [
        (0, "system", "Be brief."),
        (1, "user", "Why?"),
        (1, "user", "Why?"),
        (2, "user", "Because."),
        (4, "user", "And then"),
        (5, "assistant", " "),
    ]
    turns = table(spark, [(7, *turn) for turn in conversation])
    assert [row[-2:] for row in collect_sorted_rows(repair_conversations(turns))] == [
        ("system", "Be brief."),
        ("user", "Why?"),
        ("assistant", "Because."),
    ]
    expected_ids = spark.createDataFrame([(7,), (None,)], "conv_id long")
    empty_audit, audit = collect_sorted_rows(conversation_audits(turns, expected_ids))
    assert audit[:-1] == (7, 1, 1, 1, 1, 3, 7, "KKDRDD")
    assert empty_audit == (None, *reference_audit([]))


@pytest.mark.parametrize(
    ("session", "costs"), [("spark", EditCosts()), ("strained", CHEAP_INSERTIONS)]
)
def test_edge_case_rows_and_long_conversations(request, session, costs):
    lengths = {None: 5, 100: 3, 101: 32, 102: 33, 103: 70} | {
        i: 1 + i % 12 for i in range(60)
    }
    rows = [
        (i, *turn) for i, n in lengths.items() for turn in generate_turns(i or 0, n)
    ]
    rows += [(104, 1, "user", "Same.")] * 40 + [
        (104, 2, "assistant", "Long. " * 200_000)
    ]
    conversations = defaultdict(list)
    for conv_id, *turn in rows:
        conversations[conv_id].append(turn)
    expected = sort_rows(
        (i, *reference_audit(turns, costs)) for i, turns in conversations.items()
    )
    turns = table(request.getfixturevalue(session), rows)
    assert collect_sorted_rows(audit_repairs(plan_repairs(turns, costs))) == expected
    assert any("I" in row[-2] for row in expected) == (costs is CHEAP_INSERTIONS)


def test_empty_input(strained):
    assert conversation_audits(table(strained, []), table(strained, [])).isEmpty()
