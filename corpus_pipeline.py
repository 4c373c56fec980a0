"""From raw documents to a training mix, in five stages.

Each stage is a function of ``(spark, docs, data_dir)`` and works on all documents
that the stage before it kept.  ``run`` applies them to the ``documents`` table,
writes each stage's result to the cluster's shared folder and reads it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import decontaminate, jobs, lines, mixing, quality, simhash
from ledgerlake.llm.texts import read_table
from ledgerlake.session import new_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.keep_good_documents(docs, read_table(spark, data_dir, "labels"))


def drop_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that ten or more documents share, and bring ``n_chars`` up to date."""
    cleaned = lines.drop_common_lines(docs, min_docs=10)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Select documents and epochs by the mixture's target weights."""
    return mixing.mix_to_weights(docs, jobs.mixture_levels(), jobs.MIX_WEIGHTS)


STAGES = [
    ("quality", keep_good),
    ("common lines", drop_common_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mixture", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix made from the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
