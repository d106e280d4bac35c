"""Turn a table of raw documents into segmentations for training.

Each stage takes what its predecessor kept, and its result is written before the next one
starts, so a job that loses executors goes on from the last finished stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlog.llm import decontamination, quality, segmentation, simhash, surrogates
from sensorlog.llm.staging import written
from sensorlog.sources.tables import read_table


def count_characters(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` up to date after a change of the text."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the rules and resemble their language and source."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the passages out that a document shares with the benchmark."""
    return count_characters(decontamination.remove_passages(docs, read_table(spark, sf_dir, "benchmark")))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put surrogates in the place of personal data."""
    return count_characters(surrogates.replace_entities(docs, surrogates.secret_key()))


def sample_segmentations(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two different segmentations of every text, as piece ids."""
    return segmentation.sample_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], segmentation.MODEL))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("personal_data", replace_personal_data),
    ("segmentations", sample_segmentations),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``.

    NULL and blank texts fail the quality rules, repeated rows leave one of each, and an
    empty table gives an empty result. Columns beyond those of the stages stay as they are.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
