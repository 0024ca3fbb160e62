"""Detect benchmark passages in training documents by winnowing, using built-in Spark functions.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes every word n-gram and keeps the minimum
hash of each sliding window as a fingerprint. Two texts that share a full window share its
fingerprint, so joining on fingerprints misses no passage of that length. Each hit is then extended
to the full passage around it and compared word for word, so the result is exact.

Documents are read once and never shuffled: only the few words around a hit leave their task.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbook.llm.corpus import (
    DOCUMENT_KEYS,
    select_keyed_texts,
    sanitize_text,
    drop_documents,
)
from reelbook.operators.joins import lookup, bloom_prefilter
from reelbook.workspace import keep

# Words consist of ASCII letters, digits and any non-ASCII characters.
_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())

PASSAGE_WORDS = 10

# Items too short for a full window are fingerprinted with the largest n-gram size here that fits.
_SHORT_GRAMS = (4, 2, 1)

_POSITION_BITS = 32


@dataclass(frozen=True)
class _Winnowing:
    """Selects the minimum-hash n-gram of `gram` words from every `window` consecutive n-grams."""

    gram: int
    window: int = 1

    @property
    def guarantee(self) -> int:
        """Minimum match length, in words, that guarantees a shared fingerprint."""
        return self.gram + self.window - 1

    def ranked_grams(self, words: Column) -> Column:
        """Pack each n-gram's hash (high bits) and position (low bits), so ties break leftmost."""

        def pack_rank(first_word: Column, position: Column) -> Column:
            next_words = (
                F.get(words, position + offset) for offset in range(1, self.gram)
            )
            return (
                F.shiftleft(F.xxhash64(first_word, *next_words), _POSITION_BITS)
                + position
            )

        return F.transform(_window_starts(words, self.gram), pack_rank)

    def winners(self, words: Column, ranks: Column) -> Column:
        """Return the distinct per-window minima of `ranked_grams`. With a window of 1, every
        n-gram is selected, so only the positions are needed."""
        if self.window == 1:
            last_position = (F.size(words) - self.gram if self.gram else F.lit(0)).cast(
                "long"
            )
            return F.when(last_position >= 0, F.sequence(F.lit(0), last_position))

        def window_min(first_rank: Column, start: Column) -> Column:
            return F.least(
                first_rank, *(F.get(ranks, start + i) for i in range(1, self.window))
            )

        return F.array_distinct(
            F.transform(_window_starts(ranks, self.window), window_min)
        )


# Emits one sentinel fingerprint per document, so word counts are collected in the same pass.
_MATCH_ALL_WINNOWING = _Winnowing(gram=0)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, passage_words: int = PASSAGE_WORDS
) -> DataFrame:
    """Return one row per document that contains a passage from `benchmark` (`item_id`, `text`).

    A passage is any `passage_words` consecutive words of an item, or the whole item if shorter.
    ASCII letters are lowercased, and ASCII punctuation separates words. `spans` lists the disjoint
    word ranges covered by passages, from `start` to `end` (exclusive); `item_ids` lists their items.

    A null text has no words and matches nothing. An item with a null id contributes to `spans` but
    not to `item_ids`. Items that share an id count as one.
    """
    return _scan(docs, benchmark, passage_words)[1]


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, passage_words: int = PASSAGE_WORDS
) -> DataFrame:
    """Return each document's `n_words`, the number of them in benchmark passages (`n_hit`), and the
    `spans` and `item_ids` from `find_contamination`, which are empty for a clean document.
    """
    key = F.struct(*DOCUMENT_KEYS).alias("key")
    counts, matches = _scan(docs, benchmark, passage_words)
    counts = counts.select(key, "n_words")
    matches = matches.select(key, "spans", "item_ids")
    joined = lookup(counts, matches, ["key"], "left").withColumns(
        {name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")}
    )
    n_hit = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda n, span: n + span.end - span.start
    )
    return joined.select("key.*", "n_words", n_hit.alias("n_hit"), "spans", "item_ids")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, passage_words: int = PASSAGE_WORDS
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, leaving other rows unchanged."""
    return drop_documents(
        docs,
        keep(find_contamination(docs, benchmark, passage_words).select(*DOCUMENT_KEYS)),
    )


def _scan(
    docs: DataFrame, benchmark: DataFrame, passage_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return every row's `n_words` and the result of `find_contamination`."""
    if passage_words < 1:
        raise ValueError("passage_words must be at least 1")
    passages = keep(_extract_passages(benchmark, passage_words))
    guarantees = passages.agg(F.collect_set("guarantee")).first()[0]
    full_scheme = _Winnowing(
        gram=(passage_words + 1) // 2, window=passage_words // 2 + 1
    )
    short_schemes = [
        _Winnowing(gram) for gram in sorted(guarantees) if gram < passage_words
    ]
    benchmark_index = keep(_passage_fingerprints(passages, full_scheme, short_schemes))

    tokenized = select_keyed_texts(docs).select(
        *DOCUMENT_KEYS, _words("text").alias("words")
    )
    sentinel = docs.sparkSession.range(1).select(
        F.xxhash64(F.lit(_MATCH_ALL_WINNOWING.guarantee))
    )
    candidates = bloom_prefilter(
        _compute_fingerprints(
            tokenized, full_scheme, [*short_schemes, _MATCH_ALL_WINNOWING]
        ),
        benchmark_index.select("fingerprint").union(sentinel),
        ["fingerprint"],
    )
    candidates = keep(_trim_to_context(candidates, full_scheme))
    is_sentinel = F.col("kind") == _MATCH_ALL_WINNOWING.guarantee

    hits = lookup(candidates.where(~is_sentinel), benchmark_index, ["fingerprint"])
    matches = lookup(
        _extend_hits(hits), passages.select("passage", "item_ids"), ["passage"]
    )
    per_document = matches.groupBy(*DOCUMENT_KEYS).agg(
        F.collect_set(F.struct("start", "end")).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
    )
    return candidates.where(is_sentinel).select(
        *DOCUMENT_KEYS, "n_words"
    ), _merge_spans(per_document)


def _words(column: str | Column) -> Column:
    spaces = " " * len(_SEPARATORS)
    normalized = F.translate(
        column, ascii_uppercase + _SEPARATORS, ascii_lowercase + spaces
    )
    return F.array_remove(F.split(normalized, " "), "")


def _window_starts(items: Column, length: int) -> Column:
    return F.slice(items, 1, F.greatest(F.size(items) - length + 1, F.lit(0)))


def _extract_passages(benchmark: DataFrame, passage_words: int) -> DataFrame:
    """Return each distinct `passage` with its `item_ids` and required `guarantee` threshold."""
    items = benchmark.select("item_id", _words(sanitize_text()).alias("words"))
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - passage_words + 1, F.lit(1))
    )
    passages = items.withColumn("start", F.explode(starts)).select(
        "item_id", F.slice("words", F.col("start"), passage_words).alias("words")
    )
    length = F.size("words")
    guarantee = F.coalesce(
        *(F.when(length >= n, n) for n in (passage_words, *_SHORT_GRAMS))
    )
    return (
        passages.where(length > 0)
        .groupBy(
            F.array_join("words", " ").alias("passage"), guarantee.alias("guarantee")
        )
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )


def _compute_fingerprints(
    tokenized: DataFrame, full_scheme: _Winnowing, short_schemes: list[_Winnowing]
) -> DataFrame:
    """Return one row per `fingerprint` of `words`, with its `position` and `kind` (guarantee)."""
    ranked = tokenized.withColumn("ranked", full_scheme.ranked_grams(F.col("words")))
    scheme_structs = (
        F.struct(
            F.lit(scheme.guarantee).alias("kind"),
            F.lit(scheme.gram).alias("gram"),
            scheme.winners(F.col("words"), F.col("ranked")).alias("winners"),
        )
        for scheme in (full_scheme, *short_schemes)
    )
    selected_grams = ranked.select(
        *tokenized.columns, F.inline(F.array(*scheme_structs))
    )
    position = F.col("winner").bitwiseAND(2**_POSITION_BITS - 1).cast("int")
    fingerprint = F.xxhash64("kind", F.slice("words", position + 1, F.col("gram")))
    return selected_grams.withColumn("winner", F.explode("winners")).select(
        *tokenized.columns,
        "kind",
        position.alias("position"),
        fingerprint.alias("fingerprint"),
    )


def _passage_fingerprints(
    passages: DataFrame, full_scheme: _Winnowing, short_schemes: list[_Winnowing]
) -> DataFrame:
    """Index passages by the `fingerprint` of their first window. `extents` lists how many words
    `before` the fingerprint those passages start, and their `length`."""
    words = F.split("passage", " ")
    first_windows = passages.select(
        "guarantee",
        F.size(words).alias("length"),
        F.slice(words, 1, F.col("guarantee")).alias("words"),
    )
    fingerprints = _compute_fingerprints(
        first_windows, full_scheme, short_schemes
    ).where("kind = guarantee")
    extent = F.struct(F.col("position").alias("before"), "length")
    return fingerprints.groupBy("fingerprint").agg(
        F.collect_set(extent).alias("extents")
    )


def _trim_to_context(fingerprints: DataFrame, scheme: _Winnowing) -> DataFrame:
    """Trim `words` to the range a passage containing the fingerprint could cover, from `first`."""
    start = F.greatest(F.col("position") - scheme.window + 1, F.lit(0))
    return fingerprints.withColumns(
        {
            "n_words": F.size("words").cast("long"),
            "first": start,
            "words": F.slice(
                "words", start + 1, F.col("position") - start + scheme.guarantee
            ),
        }
    )


def _extend_hits(hits: DataFrame) -> DataFrame:
    """Extract the document's candidate `passage`, `start` and `end` for each extent of each hit."""
    start = F.col("position") - F.col("before")
    words = F.slice(
        "words", F.greatest(start - F.col("first"), F.lit(0)) + 1, F.col("length")
    )
    exploded = hits.select("*", F.inline("extents")).where(start >= 0)
    return exploded.select(
        *DOCUMENT_KEYS,
        start.alias("start"),
        (start + F.size(words)).alias("end"),
        F.concat_ws(" ", words).alias("passage"),
    )


def _merge_spans(df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent `spans`. With starts and ends sorted independently, there is a
    gap wherever a start is greater than the previous end."""
    starts, ends = F.col("starts"), F.col("ends")
    new_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
    )
    new_ends = F.filter(
        ends, lambda end, i: (i == F.size(ends) - 1) | (end < F.get(starts, i + 1))
    )
    merged = F.zip_with(
        new_starts, new_ends, lambda a, b: F.struct(a.alias("start"), b.alias("end"))
    )
    bounds = {"starts": F.sort_array("spans.start"), "ends": F.sort_array("spans.end")}
    return df.withColumns(bounds).withColumn("spans", merged).drop(*bounds)
