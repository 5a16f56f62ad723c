import math
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from highstreet.llm import language_id, queries
from tests.llm.corpus import make_documents_df, make_edge_case_documents, generate_text
from tests.support.comparing import rows


def reference_code_length(training_texts, text, order):
    """Compute the code length in bits, byte by byte, using PPM method C with exclusions."""
    context_counts = defaultdict(Counter)
    for data in (example.encode() for example in training_texts):
        for pos, byte in enumerate(data):
            for context_length in range(min(order, pos) + 1):
                context_counts[data[pos - context_length : pos]][byte] += 1
    data, bits = text.encode(), 0.0
    for pos, byte in enumerate(data):
        excluded = set()
        for context_length in range(min(order, pos), -1, -1):
            if counts := context_counts.get(data[pos - context_length : pos]):
                total = len(counts) + sum(
                    n for symbol, n in counts.items() if symbol not in excluded
                )
                bits += math.log2(total / (counts[byte] or len(counts)))
                if counts[byte]:
                    break
                excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 2, 6])
def test_code_lengths_match_reference_ppm(spark, monkeypatch, order):
    training_texts = [generate_text(1, 80, "es"), generate_text(2, 50, "es"), "\x00ab"]
    training_df = make_documents_df(spark, [(1, text, "es") for text in training_texts])
    model = language_id.train_language_model(training_df, order)
    texts = [
        generate_text(3, 40, "es"),
        "",
        generate_text(4, 40, "de"),
        "a",
        "😀\x00\x00ab",
    ]

    monkeypatch.setattr(language_id, "_TILE_BYTES", 37)
    expected = [reference_code_length(training_texts, text, order) for text in texts]
    assert model.code_lengths(pa.array(texts))[:, 0].tolist() == pytest.approx(expected)


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    labels_df = queries.read_corpus_table(spark, sample_dir).select("doc_id", "lang")
    predictions_df = queries.predicted_languages(spark, sample_dir)
    held_out_df = predictions_df.filter("held_out").join(labels_df, "doc_id")
    assert held_out_df.agg(F.avg(F.expr("int(lang = lang_pred)"))).first()[0] >= 0.98


def test_edge_cases_are_classified_as_known_language_or_undetermined(spark, corpus):
    documents = make_edge_case_documents()
    predictions = queries.predicted_languages(spark, corpus(documents)).collect()
    by_id = {row.doc_id: row for row in predictions}

    assert len(predictions) == len(documents) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {i for i in by_id if by_id[i].lang_pred == "und"} == {
        -7,
        100,
        101,
        102,
        103,
        106,
    }
    assert all(by_id[d.doc_id].lang_pred == d.lang for d in documents[:30])
    assert by_id[None].held_out and by_id[205].lang_pred == "en"


def test_held_out_documents_are_excluded_from_training(spark, corpus):
    held_out_id = next(i for i in range(99) if zlib.crc32(str(i).encode()) % 5 == 0)
    data_dir = corpus([(held_out_id, generate_text(1, 99, "de"), "de")])
    assert rows(queries.predicted_languages(spark, data_dir)) == [
        (held_out_id, True, "und", 0, None)
    ]


def test_ties_break_alphabetically_and_are_not_identified(spark):
    documents_df = make_documents_df(
        spark, [(1, "same text", "b"), (2, "same text", "a")]
    )
    predictions_df = language_id.identify_languages(
        documents_df, language_id.train_language_model(documents_df)
    )
    result_df = predictions_df.select("lang_pred", "score", language_id.is_identified())
    assert rows(result_df) == [("a", 0.5, False)] * 2


def test_sampling_limits_model_size_and_retains_rare_languages(spark):
    english_documents = [(doc_id, f"{doc_id:04d} text", "en") for doc_id in range(3000)]
    documents_df = make_documents_df(spark, [*english_documents, (0, "ñ" * 500, "es")])
    trees = language_id.train_language_model(
        documents_df, order=4, sample_bytes=100
    ).trees
    assert list(trees) == ["en", "es"]
    assert len(trees["en"].grams) <= 5 * (50 + len(english_documents[0][1]))
