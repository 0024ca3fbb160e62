"""Store token ids in Arrow stream files that a trainer can memory-map for random access.

Documents are tokenized in id order, each followed by an end-of-document token, and packed into
fixed-length sequences. Ids and masks are fixed-size lists, so sequence i of a batch is at a known
offset. Only the last sequence of a file is padded.

Each task writes its own file, and a Parquet table named `manifest` in the same directory lists the
committed files. Orphan files from failed or retried tasks are not listed and are never read.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelbook.files import HadoopFileSystem
from reelbook.functions.numbers import quotient
from reelbook.llm.corpus import map_texts, select_texts
from reelbook.llm.vocabulary import without_truncation_or_padding
from reelbook.llm.workers.token_streams import (
    SequenceLayout,
    TokenFile,
    TokenFolder,
    read_streams,
    write_stream,
)
from reelbook.operators.sequences import Sequences, sum_before
from reelbook.settings import SHUFFLE_PARTITIONS
from reelbook.workspace import keep, write_table

__all__ = ["TokenFile", "TokenFolder", "read_token_files", "write_token_files"]


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: Tokenizer,
    *,
    end_id: int,
    sequence_length: int = 2048,
) -> DataFrame:
    """Tokenize all documents, write them to the new directory `path`, and return the manifest.

    For each `file`, the manifest has `file_no`, `n_documents`, `n_tokens`, `n_sequences` and the
    global offsets `first_token` and `first_sequence`. Token ids use 16 bits if they fit, else 32.
    Executors write through Arrow, so `path` must be on a file system that Arrow also supports.

    A null or empty text produces only `end_id`. Null document ids sort first, and rows with the
    same id are ordered deterministically. A long document spans as many sequences as it needs.
    """
    if sequence_length < 1 or not 0 <= end_id < 2**32:
        raise ValueError(
            "sequence_length must be positive, and end_id must fit in 32 bits"
        )
    spark = docs.sparkSession
    fs = HadoopFileSystem(docs.sparkSession)
    if fs.exists(path):
        raise FileExistsError(f"{path} already exists")
    fs.touch(f"{path}/_STARTED")

    max_token_id = max(end_id, *tokenizer.get_vocab().values())
    layout = SequenceLayout(
        sequence_length, np.dtype("<u2" if max_token_id < 2**16 else "<u4"), end_id
    )
    # Each worker reuses its own copy of the broadcast, so its word cache persists across tasks.
    broadcast_state = spark.sparkContext.broadcast(
        (without_truncation_or_padding(tokenizer), {})
    )

    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    # Duplicate rows are interchangeable, so salt by source partition id to spread them over tasks.
    salted = select_texts(docs).withColumn("origin", F.spark_partition_id())
    written_files = map_texts(
        salted.repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .drop("origin"),
        partial(write_stream, broadcast_state, layout, fs.uri(path)),
        "file_no long, file string, n_documents long, n_tokens long",
    )
    n_sequences = quotient(F.col("n_tokens") + sequence_length - 1, sequence_length)
    file_stats = keep(written_files.withColumn("n_sequences", n_sequences))
    manifest = Sequences.by_position(file_stats, [], "file_no").scan(
        first_token=sum_before(F.col("n_tokens")),
        first_sequence=sum_before(F.col("n_sequences")),
    )
    return write_table(manifest.rows, f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of token files as one row per document: `doc_id`, `start` (its global token
    offset) and `ids` (little-endian uint32 token ids, including the end-of-document token).
    """
    manifest = spark.read.parquet(f"{path}/manifest")
    repartitioned = manifest.repartitionByRange(
        SHUFFLE_PARTITIONS.of(manifest), "file_no"
    )
    return repartitioned.select("file", "first_token").mapInArrow(
        partial(read_streams, HadoopFileSystem(spark).uri(path)),
        "doc_id long, start long, ids binary",
    )
