"""Build shuffled training shards from a raw corpus.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py hdfs:///corpus hdfs:///shards

The corpus directory contains the Parquet tables ``documents``, ``labels`` and ``benchmark``. Each stage consumes the
previous stage's output. Results are materialized to shared storage, so executor loss never recomputes a stage.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from odograph.llm.corpus import read_documents, read_table
from odograph.llm.decontamination import find_leaks, without_leaks
from odograph.llm.mixing import cyclic_weights, plan_mix
from odograph.llm.near_duplicates import drop_near_duplicates
from odograph.llm.quality import train_quality_model
from odograph.llm.queries import MIN_QUALITY, NUM_SHARDS
from odograph.llm.sharding import write_shards
from odograph.session import build_session
from odograph.storage.scratch import new_scratch_path, temporary_tables

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the labelled documents. Keep all rows if there are no labels."""
    model = train_quality_model(
        read_documents(spark, sf_dir), read_table(spark, sf_dir, "labels")
    )
    return model.accepted(docs, MIN_QUALITY)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and near-duplicates (80% five-word shingle overlap), keeping the lowest id per group."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an exact or near match of a benchmark item. Null and empty texts never match."""
    return without_leaks(docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents (up to three times) to match cyclic source weights of 1, 2, 3.

    A null source sorts last, and documents without words are dropped.
    """
    return plan_mix(docs, cyclic_weights(docs)).whole_documents(docs)


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows, including duplicates, to 24 shuffled shards and add ``shard`` and ``slot`` columns."""
    return write_shards(docs, new_scratch_path(spark, "shards"), NUM_SHARDS)


STAGES: list[tuple[str, Stage]] = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str, output_path: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return a DataFrame that reads the shards.

    Shards are written to the new directory ``output_path``, or to shared storage by default. Empty input gives no rows.
    """
    *preprocessing_stages, (_, sharding_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with temporary_tables(spark):
        for _, stage in preprocessing_stages:
            with temporary_tables(spark) as persist:
                docs = persist(stage(spark, docs, sf_dir))
        return (
            write_shards(docs, output_path, NUM_SHARDS)
            if output_path
            else sharding_stage(spark, docs, sf_dir)
        )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From a raw corpus to shuffled training shards."
    )
    parser.add_argument("corpus", help="the folder that holds the input tables")
    parser.add_argument("output", help="a new folder for the shards")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.corpus, options.output)
