"""Queries that run each operator with standard parameters: one row per document, page or chat."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.functions.numbers import quotient
from reelbook.llm.conversations import audit_repairs, plan_repairs
from reelbook.llm.corpus import read_table, sanitize_text
from reelbook.llm.decontamination import measure_contamination
from reelbook.llm.main_text import extract_main_text
from reelbook.llm.mixing import assign_copies
from reelbook.llm.near_duplicates import SimilarityRule, find_near_duplicates
from reelbook.llm.periodic_runs import find_periodic_runs
from reelbook.llm.pseudo_likelihood import score_corpus
from reelbook.llm.quality import BASE_RULES, evaluate_documents
from reelbook.llm.secret_scan import (
    find_secrets,
    inject_synthetic_secrets,
    train_tagger,
)
from reelbook.llm.sharding import assign_shards
from reelbook.llm.token_counts import count_tokens
from reelbook.llm.token_files import read_token_files, write_token_files
from reelbook.llm.toxicity import attach_labels, score_toxicity, train_toxicity_model
from reelbook.llm.vocabulary import load_tokenizer
from reelbook.llm.workers.repair_audits import COUNTS
from reelbook.llm.workers.secret_spans import PATTERNS, TAGGED
from reelbook.workspace import resolve_output_path

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
CONTEXT_TOKENS = 2048
SOURCE_WEIGHTS = (5, 2, 1)
N_SHARDS = 8
TOXICITY_THRESHOLD = 0.7


def token_file_index(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write all documents as token files, then read back each one's offset, length and checksum."""
    docs = read_table(spark, data_dir, "documents")
    path = resolve_output_path(spark, output, "tokens")
    tokenizer = load_tokenizer(TOKENIZER)
    write_token_files(
        docs, path, tokenizer, end_id=END_ID, sequence_length=CONTEXT_TOKENS
    )
    return read_token_files(spark, path).select(
        "doc_id",
        "start",
        quotient(F.octet_length("ids"), 4).alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules, and document- and host-level filter results."""
    return evaluate_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", F.lit(list(BASE_RULES))).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "host",
        "host_failure_rate",
        "host_rejected",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return measure_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% similarity over three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    clusters = find_near_duplicates(docs, SimilarityRule(shingle_words=3, percent=85))
    return clusters.select("doc_id", "n_shingles", "component_id", "kept")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), load_tokenizer(TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to the mix, with its source's size and target."""
    return assign_copies(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "source",
        "rate",
        "copies",
    )


def fluency_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a masked model trained on the whole corpus."""
    return score_corpus(read_table(spark, data_dir, "documents"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts, a checksum of its pattern matches, and all spans.

    A pattern's span covers the whole match, so an assignment's span includes the variable name.
    """
    docs = read_table(spark, data_dir, "documents")
    tagger = train_tagger(inject_synthetic_secrets(docs, file_kind="lang"))
    pattern_spans = F.filter("spans", lambda span: span.kind != TAGGED)
    return find_secrets(docs, tagger, file_kind="lang", whole_matches=True).select(
        "doc_id",
        *map(_count_spans, PATTERNS),
        F.sha2(_spans_as_text(pattern_spans), 256).alias("base_sha256"),
        _spans_as_text(F.col("spans")).alias("spans"),
        _count_spans(TAGGED),
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and co-locating identical texts."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_crc32", F.crc32(sanitize_text())
    )
    return assign_shards(docs, N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. One third of the documents are `held_out` from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = train_toxicity_model(attach_labels(docs, labels.where(~is_held_out)))
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def conversation_audits(turns: DataFrame, expected: DataFrame) -> DataFrame:
    """Report the errors and minimum-cost repair for each `conv_id` in `expected`. A conversation
    with no `turns` needs no repair."""
    audits = audit_repairs(plan_repairs(turns)).withColumnRenamed("conv_id", "found")
    conv_ids = expected.select("conv_id").distinct()
    joined = conv_ids.join(audits, F.expr("conv_id <=> found"), "left").drop("found")
    defaults = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return joined.fillna(defaults | dict.fromkeys(COUNTS, 0))


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Return each document's strongest periodic run and checksums of its runs and collapsed text."""
    lines = F.transform(
        "runs",
        lambda run: F.format_string("%d,%d,%d\n", run.start, run.length, run.period),
    )
    return find_periodic_runs(docs).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "strongest.*",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def _count_spans(kind: str) -> Column:
    return (
        F.size(F.filter("spans", lambda span: span.kind == kind))
        .cast("long")
        .alias(f"n_{kind}")
    )


def _spans_as_text(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")
