"""From raw documents to packed training sequences, stage by stage.

Each stage reads what the one before it has written, so a stopped run can go
on from the last complete stage and no stage repeats another's work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billcycle.llm import quality_classifier
from billcycle.llm.decontamination import decontaminated
from billcycle.llm.line_dedup import LineIndex, without_shared_lines
from billcycle.llm.near_duplicates import without_near_duplicates
from billcycle.llm.packing import packed, token_pieces
from billcycle.llm.storage import work_folder

TOKENIZER = "byte_bpe_50k.json"


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on all labels, finds good."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    return quality_classifier.good_documents(docs, quality_classifier.fit(docs, labels))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one has; those with nothing else go."""
    index = LineIndex(spark)
    index.insert(docs, parts=2)
    left = without_shared_lines(docs, index).where((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % or more of its 5-word phrases."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark worth 5 % of their words."""
    return decontaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids and their places in sequences of 2048."""
    return packed(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)))


STAGES = [
    ("quality", keep_good),
    ("lines", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of the folder `sf_dir`; returns the last one's result."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
