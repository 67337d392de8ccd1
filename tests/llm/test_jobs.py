"""Validate the corpus jobs on sample tables against SQL, reference libraries and held-out labels."""

import zlib
from itertools import accumulate

import numpy as np
import pytest

from staywise.llm import jobs, jobs_sql
from staywise.sources.storage import Store
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.fixture(scope="module")
def documents(spark, small_dir):
    return collect_sorted_rows(
        Store(spark, small_dir).read("documents").select("doc_id", "text")
    )


def test_shard_index_matches_reference_token_ids(
    spark, small_dir, documents, library_ids
):
    ids_by_doc = {doc_id: [*library_ids(text), 2] for doc_id, text in documents}
    lengths = list(map(len, ids_by_doc.values()))
    checksums = map(checksum, ids_by_doc.values())
    expected = list(zip(ids_by_doc, accumulate(lengths, initial=0), lengths, checksums))
    assert collect_sorted_rows(jobs.token_shard_index(spark, small_dir)) == expected


def test_packing_plan_covers_all_chunks_with_low_padding(
    spark, small_dir, documents, library_ids
):
    plan = jobs.packing_plan(spark, small_dir).toArrow().to_pandas()
    assert sorted(zip(plan.doc_id, plan.start, plan.ids_crc32)) == [
        (doc_id, start, checksum([*library_ids(text), 0][start : start + 2048]))
        for doc_id, text in documents
        for start in range(0, len(library_ids(text)) + 1, 2048)
    ]
    assert plan.sequence_id.nunique() < plan.length.sum() / 2048 + 2


def test_all_documents_round_trip_through_sentencepiece(spark, small_dir, documents):
    actual_df = jobs.sentence_piece_ids(spark, small_dir).select("doc_id", "round_trip")
    assert collect_sorted_rows(actual_df) == [(doc_id, True) for doc_id, _ in documents]


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.quality_verdicts, jobs_sql.BASE_QUALITY_COUNTS),
        (jobs.near_duplicate_groups, jobs_sql.NEAR_DUPLICATE_GROUPS),
    ],
    ids=["quality_verdicts", "near_duplicate_groups"],
)
def test_job_matches_reference_sql(spark, small_dir, job, statement):
    expected = run_sql(statement, small_dir)
    assert_same_rows(job(spark, small_dir).select(expected.column_names), expected)


@pytest.mark.parametrize(
    ("job", "label", "modulus", "remainder"),
    [(jobs.quality_scores, "quality", 3, 1), (jobs.toxicity_scores, "toxic", 5, 0)],
)
def test_predicts_held_out_labels_without_leakage(
    spark, small_dir, store, job, label, modulus, remainder
):
    input_store = Store(spark, small_dir)
    scores_df = job(spark, small_dir)
    rows = scores_df.join(input_store.read("labels"), "doc_id").collect()
    held_out = [
        row
        for row in rows
        if zlib.crc32(str(row.doc_id).encode()) % modulus == remainder
    ]
    assert held_out == [row for row in rows if row.held_out]
    assert np.mean([row.predicted == row[label] for row in held_out]) >= 0.9

    flip_expr = f"if(doc_id IN {tuple(row.doc_id for row in held_out)}, 1 - {label}, {label}) AS {label}"
    store.write("labels", input_store.read("labels").selectExpr("doc_id", flip_expr))
    store.write("documents", input_store.read("documents").select("doc_id", "text"))
    assert_same_rows(job(spark, store.root), scores_df)
