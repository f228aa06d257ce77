"""End-to-end pipeline tests on the sample corpus with injected synthetic documents."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.comparison import collect_rows
from tests.llm.documents import CONFLICTING_COLUMN_NAMES, read_stored_rows


def write_corpus(folder: Path, rows: list[tuple], labels: pa.Table) -> str:
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    }
    extra_columns = dict.fromkeys(
        CONFLICTING_COLUMN_NAMES, pa.nulls(len(rows), pa.string())
    )
    pq.write_table(pa.table(columns | extra_columns), folder / "documents.parquet")
    pq.write_table(labels, folder / "labels.parquet")
    return str(folder)


def test_each_stage_drops_targeted_documents_and_keeps_clean_ones(
    spark, medium_dir, tmp_path
):
    rows = read_stored_rows(medium_dir, "documents", "doc_id", "text")
    labels = read_stored_rows(medium_dir, "labels", "doc_id", "quality", "toxic")
    clean_ids = [
        doc_id
        for doc_id, *flags in labels
        if flags == [1, 0] and len(rows[doc_id][1].split()) >= 50
    ]
    text = max((rows[doc_id][1] for doc_id in clean_ids), key=len)
    words = text.split()[:200]
    injected_by_stage = {
        "quality_rules": [(5000, None), (5001, ""), (5002, "&&& ".join(words))],
        "toxicity": [
            (5003, " ".join([*words, "you idiot, moron, scum, loser and clown"]))
        ],
        "simhash_near_dedup": [(5004, text), (5004, text), (5005, f"{text} more")],
    }
    corpus_dir = write_corpus(
        tmp_path,
        sum(injected_by_stage.values(), rows),
        pq.read_table(f"{medium_dir}/labels.parquet"),
    )
    packed_df = corpus_pipeline.run(spark, corpus_dir, str(tmp_path / "stages"))

    input_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for stage, injected_rows in injected_by_stage.items():
        output_df = spark.read.parquet(str(tmp_path / "stages" / stage))
        assert output_df.dtypes == input_df.dtypes
        dropped_ids = {
            doc_id
            for (doc_id,) in collect_rows(
                input_df.exceptAll(output_df).select("doc_id")
            )
        }
        assert {doc_id for doc_id in dropped_ids if doc_id >= 5000} == {
            doc_id for doc_id, _ in injected_rows
        }
        assert (
            stage == "simhash_near_dedup"
            or len(dropped_ids & set(clean_ids)) <= len(clean_ids) / 100
        )
        input_df = output_df
    assert input_df.count() == input_df.select("text").distinct().count()
    assert set(collect_rows(packed_df.select("doc_id"))) == set(
        collect_rows(input_df.select("doc_id"))
    )


def test_empty_corpus_produces_no_sequences(spark, medium_dir, tmp_path):
    labels = pq.read_table(f"{medium_dir}/labels.parquet").slice(0, 0)
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], labels)).isEmpty()
