import pytest

import corpus_pipeline
from highstreet.llm.queries import read_corpus_table
from tests.llm.corpus import sort_nulls_first, make_edge_case_documents, generate_text
from tests.support.comparing import rows

BENCHMARK = [(1, generate_text(900, 15)), (None, None)]
DUPLICATE_AND_NULL_IDS = [6, 6, None]


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (
            corpus_pipeline.drop_exact_copies,
            [3, 200, -7, 100, 101, *DUPLICATE_AND_NULL_IDS],
        ),
        (
            corpus_pipeline.drop_near_copies,
            [200, 201, 202, 203, 100, 101, 102, *DUPLICATE_AND_NULL_IDS],
        ),
        (corpus_pipeline.drop_contaminated, [204, 205]),
    ],
)
def test_stage_drops_only_expected_rows_and_preserves_schema(
    spark, corpus, stage, dropped
):
    data_dir = corpus(make_edge_case_documents(), benchmark=BENCHMARK)
    documents_df = read_corpus_table(spark, data_dir)
    filtered_df = stage(spark, documents_df, data_dir)
    assert filtered_df.dtypes == documents_df.dtypes
    assert rows(documents_df.exceptAll(filtered_df), "doc_id") == sort_nulls_first(
        zip(dropped)
    )


def test_drops_documents_with_unidentified_language(spark, corpus):
    data_dir = corpus(make_edge_case_documents())
    documents_df = read_corpus_table(spark, data_dir)
    filtered_df = corpus_pipeline.keep_identified(spark, documents_df, data_dir)
    dropped_ids = {
        doc_id for doc_id, in rows(documents_df.exceptAll(filtered_df), "doc_id")
    }
    assert filtered_df.dtypes == documents_df.dtypes
    assert dropped_ids >= {-7, 100, 101, 102, 103, 106, 107}
    assert not dropped_ids & {*range(30), 200, 202, 204, 205, None}


def test_only_clean_documents_are_packed(spark, corpus):
    clean_docs = [(doc_id, generate_text(doc_id, 400)) for doc_id in range(10)]
    rejected_docs = [
        (10, "?!"),
        (11, clean_docs[1][1]),
        (12, clean_docs[2][1].title()),
        (13, generate_text(900, 99)),
    ]
    packed_df = corpus_pipeline.run(
        spark, corpus(clean_docs + rejected_docs, benchmark=BENCHMARK)
    )
    assert rows(packed_df, "doc_id", "start") == [(doc_id, 0) for doc_id in range(10)]


def test_empty_corpus_produces_no_sequences(spark, corpus):
    assert corpus_pipeline.run(spark, corpus()).collect() == []
