"""Aggregate a stream of repair edits into one audit record per conversation."""

import hashlib
import io
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa

from reelbook.llm.workers.edit_search import DELETE, FAULTS, INSERT

COUNTS = ("gaps", *FAULTS, "illegal", "cost")

# Valid role transitions, identified by the first letter of each role.
_LEGAL_PAIRS = {("s", "u"), ("u", "a"), ("a", "u")}

_AUDITS_PER_BATCH = 4096


def audit_batches(
    schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one audit row per conversation. Its edits must be contiguous and in order."""
    edits = (edit for batch in batches for edit in batch.to_pylist())
    conversations = groupby(edits, itemgetter("conv_id"))
    audits = (
        {"conv_id": conv_id, **_build_audit(group)} for conv_id, group in conversations
    )
    while rows := list(islice(audits, _AUDITS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows, schema)


def _build_audit(edits: Iterable[dict]) -> dict:
    counts = Counter()
    edit_codes = io.StringIO()
    repaired_hash = hashlib.sha256()
    previous, separator = None, ""
    for row in edits:
        edit_codes.write(row["edit"])
        counts["cost"] += row["cost"]
        if row["edit"] != DELETE:
            repaired_hash.update(f"{separator}{row['new_role']}:{row['text']}".encode())
            separator = "\n"
        if row["edit"] != INSERT:
            counts[row["fault"]] += 1
            if previous is not None:
                counts["illegal"] += (
                    previous["role"][:1],
                    row["role"][:1],
                ) not in _LEGAL_PAIRS
                if previous["turn"] is not None:
                    counts["gaps"] += max(row["turn"] - previous["turn"] - 1, 0)
            previous = row
    metrics = {name: min(counts[name], 2**63 - 1) for name in COUNTS}
    return metrics | {
        "audit": edit_codes.getvalue(),
        "repaired_sha256": repaired_hash.hexdigest(),
    }
