"""Small synthetic corpora and pure Python reference implementations of the operators."""

import re
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Row = tuple[int | None, str | None, str | None]

# Column names the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    """row key text_key host kept n_words words node sketch size lot rate target weight
    member group shard slot spans count""".split()
)

_SYLLABLES = "ba ce di fo gu ha ké li mo nu pa re si to vü wa".split()


def generate_prose(seed: int, n_words: int = 60) -> str:
    """Generate sentences of synthetic words. Different seeds share almost no phrases."""
    rng = Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = (
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    )
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def make_edge_case_rows() -> list[Row]:
    """Return (doc_id, text, source) rows: nulls, blanks, duplicate rows and ids, a long text."""
    return [
        (1, generate_prose(1), "a"),
        (1, generate_prose(1), "a"),
        (2, generate_prose(1), "b"),
        (3, None, "a"),
        (4, "", None),
        (5, " \t\r\n\x0b\x0c ", "b"),
        (6, "one", "b"),
        (None, generate_prose(2), "a"),
        (None, None, None),
        (7, generate_prose(3), None),
        (7, generate_prose(4), "c"),
        (-8, "Ünï code 東京 😀 é İ ΟΔΟΣ \x00 \x1c\x85 <|endoftext|>x don't", "c"),
        (2**62, generate_prose(5, 30_000), "c"),
    ]


def documents(spark: SparkSession, rows: list[Row]) -> DataFrame:
    """Build a multi-partition DataFrame from `rows`, with `CONFLICTING_COLUMNS` added."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, schema)
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    return spark.createDataFrame(table).repartition(2).withColumns(extra_columns)


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples in ascending order, nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def get_shingles(text: str | None, width: int) -> frozenset:
    """Return the set of word shingles in the text."""
    words = split_words(lower_ascii(text))
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_clusters(
    rows: list[Row], width: int, threshold_pct: int
) -> list[tuple]:
    """Cluster by all-pairs Jaccard similarity into (doc_id, shingle count, min id in cluster)."""
    shingle_sets = [get_shingles(text, width) for _, text, _ in rows]
    clusters = [{i} for i in range(len(rows))]
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            n_shared = len(left & right)
            if n_shared and 100 * n_shared >= threshold_pct * (
                len(left) + len(right) - n_shared
            ):
                merged = clusters[i] | clusters[j]
                for member in merged:
                    clusters[member] = merged
    ids = [
        [rows[i][0] for i in members if rows[i][0] is not None] for members in clusters
    ]
    return sort_rows(
        (row[0], len(shingles), min(member_ids, default=None))
        for row, shingles, member_ids in zip(rows, shingle_sets, ids, strict=True)
    )
