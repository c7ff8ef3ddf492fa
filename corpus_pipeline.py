"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. The four
filter stages return a subset of their input rows unchanged; the last returns packed token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gablework.llm.corpus import read_corpus
from gablework.llm.exact_dedup import drop_exact_copies
from gablework.llm.jaccard_join import drop_near_duplicates
from gablework.llm.jobs import (
    build_piece_manifest,
    toxicity_model,
    build_training_sequences,
)
from gablework.llm.quality_rules import drop_low_quality
from gablework.llm.toxicity import drop_toxic
from gablework.sources.table import resolve_output_folder, publish


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on corpus labels. Keeps null and empty texts."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the largest id. Treats null text as empty."""
    return drop_exact_copies(docs, keep_largest_id=True)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. Keeps texts with no words."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows and return each piece's position and token ids. Empty text yields only EOS."""
    return build_piece_manifest(build_training_sequences(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    Each stage writes a table named after it under ``output``, which the next stage reads. Texts are
    never truncated, deduplication prefers non-null ids, and duplicate rows collapse to one. Extra
    columns pass through the filters regardless of name, and empty input produces empty output.
    """
    output_dir = resolve_output_folder(spark, output, "corpus")
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = publish(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
