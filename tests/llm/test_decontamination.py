import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from highstreet.llm.buffers import lengths_to_offsets
from highstreet.llm.decontamination import find_contamination
from highstreet.llm.fm_index import FMIndex, suffix_array
from tests.llm.corpus import make_documents_df, generate_text
from tests.support.comparing import get_physical_plan, rows

RESULT_COLUMNS = ["doc_id", "n_words", "n_hit", "item_ids", "spans", "clean_text"]
SYMBOL_LISTS = st.lists(st.integers(1, 3), max_size=60)


def make_benchmark_df(spark, texts):
    return make_documents_df(spark, enumerate(texts, 9)).withColumnRenamed(
        "doc_id", "item_id"
    )


@given(SYMBOL_LISTS, st.integers(1, 5))
def test_suffix_array_matches_naive_sort(symbols, repeats):
    text = [*symbols * repeats, 0]
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert suffix_array(np.array(text)).tolist() == expected


@given(
    SYMBOL_LISTS,
    st.lists(st.lists(st.sampled_from([1, 2, 3, -1]), min_size=1), min_size=1),
)
def test_fm_index_locates_every_occurrence(symbols, phrases):
    text = [*symbols, 3, 0]
    lengths = np.array([len(phrase) for phrase in phrases])
    index = FMIndex(np.array(text), sample_every=5)
    match_ranges = index.search(
        np.concatenate(phrases), lengths_to_offsets(lengths)[:-1], lengths
    )
    for phrase, start, count in zip(phrases, *match_ranges):
        expected = [
            pos for pos in range(len(text)) if text[pos : pos + len(phrase)] == phrase
        ]
        assert sorted(index.locate(np.arange(start, start + count))) == expected


def test_matches_are_merged_into_spans_and_removed(spark):
    texts = ["😀 One, two THREE four; x lone!", "one two", "three four", None]
    benchmark_df = make_benchmark_df(
        spark, ["one two three four", "LONE", "two three four", "x y"]
    )
    result_df = find_contamination(
        make_documents_df(spark, enumerate(texts)), benchmark_df, window_words=3
    )
    assert rows(result_df, *RESULT_COLUMNS) == [
        (0, 7, 5, ["10", "11", "9"], [(2, 21), (25, 29)], "😀 ; x !"),
        (1, 2, 0, [], [], None),
        (2, 2, 0, [], [], None),
        (3, 0, 0, [], [], None),
    ]
    assert "Exchange" not in get_physical_plan(result_df)


def test_small_shards_and_benchmark_blocks_do_not_change_results(spark):
    documents_df = make_documents_df(
        spark, [(seed, generate_text(seed % 9, 20 + seed)) for seed in range(24)]
    )
    benchmark_df = make_benchmark_df(
        spark, [generate_text(seed % 5, 12 + 3 * seed) for seed in range(10)]
    )
    expected = rows(find_contamination(documents_df, benchmark_df), *RESULT_COLUMNS)
    assert (
        rows(
            find_contamination(documents_df, benchmark_df, shard_bytes=200),
            *RESULT_COLUMNS
        )
        == expected
    )
    assert {row[2] > 0 for row in expected} == {True, False}
