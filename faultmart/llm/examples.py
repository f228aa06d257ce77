"""Sampling of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultmart.llm.texts import sanitize_text


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Return `doc_id`, `text` and a boolean `label` for at most `limit` labelled documents.

    Selects the ids with the smallest hashes, so the sample is independent of row order. Null ids,
    null labels and ids with conflicting labels are dropped. Documents that share an id are
    deduplicated by keeping the lexicographically smallest text.
    """
    is_positive = F.col(label_col).cast("boolean")
    sampled_labels = (
        labels.groupBy("doc_id")
        .agg(F.min(is_positive).alias("label"), F.max(is_positive).alias("highest"))
        .filter("label = highest")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min(sanitize_text()).alias("text"))
    )
