"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. The
first three stages filter documents and preserve their schema. The last returns a packing plan for
the document chunks. See each operator for how it handles null, empty and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultmart.llm import jobs
from faultmart.llm.corpus import Corpus
from faultmart.llm.near_duplicates import deduplicate_by_group, near_duplicate_groups
from faultmart.llm.toxicity import fit_toxicity
from faultmart.sources.scratch import create_scratch_folder


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select id and text, and nest the full row in a struct so operators can't overwrite it."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or dissimilar to those labelled good."""
    evaluated = jobs.apply_quality_rules(_wrap_rows(docs), Corpus(spark, sf_dir).labels)
    return evaluated.filter("kept").select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled corpus."""
    corpus = Corpus(spark, sf_dir)
    scored = fit_toxicity(corpus.documents, corpus.labels).score(_wrap_rows(docs))
    return scored.filter(F.col("score") < jobs.SCORE_THRESHOLD).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates."""
    return deduplicate_by_group(
        docs, near_duplicate_groups(docs, shingle_words=3, max_distance=2)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a training sequence."""
    return jobs.build_packing_plan(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, root: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each to a subfolder of `root` (default: scratch)."""
    root = root or create_scratch_folder(spark, "corpus").path
    docs = Corpus(spark, sf_dir).documents
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
