"""Cleans a table of documents for language-model training, stage by stage.

``STAGES`` lists names and functions ``(spark, docs, base_dir)``. A stage takes
what the one before it kept and returns the same columns; the last one returns
piece ids instead of texts. ``run`` applies them all, each written as Parquet.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.llm import decontamination, line_dedup, near_duplicates, subwords, tables, toxicity
from scorelake.workspace import output_path

MAX_TOXICITY = 0.3
# Words in a window, and percent of windows that near duplicates share.
NEAR = (5, 80)


def without_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose chance to be toxic is below ``MAX_TOXICITY``."""
    model = toxicity.fit_toxicity(docs, tables.read(spark, base_dir, "labels"))
    return toxicity.with_toxicity(docs, model, "_toxicity").where(F.col("_toxicity") < MAX_TOXICITY).drop("_toxicity")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, without lines that earlier ones have. Near duplicates stay
    recognisable, for the next stage drops them as wholes."""
    cleaned = line_dedup.drop_repeated_lines(docs, keep_copies=NEAR).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs, *NEAR)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that contain no benchmark question."""
    found = decontamination.with_benchmark_items(docs, tables.read(spark, base_dir, "benchmark"), name="_items")
    return found.where(F.size("_items") == 0).drop("_items")


def to_pieces(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Piece ids of each document, ready for training."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return subwords.with_piece_ids(docs, model).select("doc_id", "lang", "source", "piece_ids")


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_items),
    ("sentencepiece encoding", to_pieces),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the piece ids."""
    docs, folder = tables.read(spark, base_dir, "documents"), uuid4().hex
    for k, (_, stage) in enumerate(STAGES):
        path = output_path(spark, "corpus", folder, str(k))
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
