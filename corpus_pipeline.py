"""Convert a table of documents into packed training sequences in five stages.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py INPUT_DIR OUTPUT_DIR

Each stage processes the full output of the previous stage. See ``crawlframes.llm.stages`` for edge-case handling.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from crawlframes.llm import jobs, stages
from crawlframes.session import build_session
from crawlframes.sources.scratch import drop_scratch_table, materialize


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are not in one of the corpus languages."""
    return stages.keep_known_languages(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one per cluster of exact and near duplicates."""
    return stages.drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long passages, keeping only the first occurrence of each."""
    return stages.remove_repeated_passages(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the target source weights."""
    return stages.mix_sources(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    return stages.pack_documents(docs)


STAGES = [
    ("language_id", language_id),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("source_mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return one row per packed chunk.

    Each stage's output is materialized as Parquet in shared storage and dropped once the next output is written.
    """
    docs = jobs.read(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        if stage_index:
            drop_scratch_table(previous_docs)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("input_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output_dir", help="a new folder for the table of packed pieces"
    )
    options = parser.parse_args()
    run(build_session(), options.input_dir).write.parquet(options.output_dir)
