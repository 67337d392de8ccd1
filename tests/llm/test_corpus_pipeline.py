"""End-to-end tests for the corpus pipeline, from raw documents to packed sequences."""

import random

import pytest

import corpus_pipeline
from staywise.sources.storage import Store
from tests.llm.corpus import (
    ids_of,
    make_low_quality_text,
    make_edge_case_documents,
    make_prose,
    make_documents_df,
)
from tests.support import run_concurrently


@pytest.fixture(scope="module")
def texts():
    """Return clean and low-quality texts, plus exact and near duplicates.

    Includes repetitive texts that only the classifier can reject.
    """
    rng = random.Random(18)
    clean = [make_prose(rng, rng.randrange(150, 900)) for _ in range(200)]
    repetitive = [
        " ".join(f"{word} " * 6 for word in make_prose(rng, 30).split())
        for _ in range(10)
    ]
    duplicates = [*clean[:10], *(f"{text} and more" for text in clean[5:15])]
    return [
        *clean,
        *(make_low_quality_text(rng, 200) for _ in range(80)),
        *repetitive,
        *duplicates,
        None,
        "",
        "short",
    ]


@pytest.fixture(scope="module")
def tables(spark, texts, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("corpus")))
    store.write("documents", make_documents_df(spark, enumerate(texts)))
    store.write(
        "labels",
        spark.range(280).selectExpr("id AS doc_id", "int(id < 200) AS quality"),
    )
    return store


def test_packs_only_clean_deduplicated_documents(
    spark, tables, texts, library_ids, store
):
    ids_by_doc = {}
    for row in sorted(corpus_pipeline.run(spark, tables.root, store.root).collect()):
        ids_by_doc.setdefault(row.doc_id, []).extend(ids_of(row.ids))
    assert ids_by_doc == {
        doc_id: [*library_ids(text), 0] for doc_id, text in enumerate(texts[:200])
    }

    stage_dfs = [
        tables.read("documents"),
        *(store.read(name) for name, _ in corpus_pipeline.STAGES[:-1]),
    ]
    assert all(df.columns == stage_dfs[0].columns for df in stage_dfs)
    row_counts = [df.count() for df in stage_dfs]
    assert row_counts == sorted(set(row_counts), reverse=True)


def test_all_stages_handle_edge_case_and_empty_input(spark, tables, odd, empty):
    def make_stage_runner(stage):
        return lambda: [stage(spark, df, tables.root).collect() for df in (odd, empty)]

    futures = run_concurrently(
        {name: make_stage_runner(stage) for name, stage in corpus_pipeline.STAGES}
    )
    *filter_results, (pieces, empty_pieces) = (
        future.result() for future in futures.values()
    )
    assert {row.doc_id for row in pieces} == dict(
        make_edge_case_documents()
    ).keys() and not empty_pieces
    for filtered_rows, empty_result in filter_results:
        assert (
            filtered_rows
            and set(filtered_rows) <= set(odd.collect())
            and not empty_result
        )
