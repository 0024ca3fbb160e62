"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last returns rows from its input unmodified and preserves its schema.

    spark-submit corpus_pipeline.py FOLDER OUTPUT
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelbook.llm.corpus import read_table
from reelbook.llm.decontamination import drop_contaminated
from reelbook.llm.mixing import mix_documents
from reelbook.llm.near_duplicates import drop_near_duplicates
from reelbook.llm.quality import drop_low_quality
from reelbook.llm.queries import N_SHARDS, SOURCE_WEIGHTS
from reelbook.llm.sharding import assign_shards, write_shards
from reelbook.workspace import materialize_with_cleanup


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality sources and documents that fail a rule, including null or empty texts."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest ID per near-duplicate group (80% five-word shingle overlap)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or a shorter item in full.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. An empty
    benchmark drops nothing.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match the source weights, preserving IDs.

    The null source sorts last, texts with no words are sampled once, copy counts are rounded
    separately for duplicate rows, and ties are broken by hash. Empty input gives empty output.
    """
    return mix_documents(docs, SOURCE_WEIGHTS)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `size`, `shard` and `slot` columns, assigning identical texts to the same shard.

    Null text is treated as empty, ties are broken by hash, and duplicate rows get consecutive
    slots. Empty input gives empty output with the added columns.
    """
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each result is materialized as Parquet in the shared
    directory, so losing an executor never recomputes a completed stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    """Parse command-line arguments, run the pipeline and write the shards."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "folder", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    write_shards(run(spark, args.folder), args.output)


if __name__ == "__main__":
    main()
