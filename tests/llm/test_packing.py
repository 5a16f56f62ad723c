from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from highstreet.llm import packing, queries
from highstreet.llm.tokenizing import resolve_tokenizer_path
from tests.llm import brute_force
from tests.llm.corpus import (
    make_documents_df,
    sort_nulls_first,
    make_edge_case_documents,
)
from tests.support.comparing import rows

TOKENIZER = "word_bpe_49k.json"


def validate_sequence_sizes(packed_df):
    """Assert that sequence IDs and piece offsets are contiguous, and return the sequence sizes."""
    sizes = Counter()
    for sequence_id, offset, length in rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sizes[sequence_id]
        sizes[sequence_id] += length
    assert list(sizes) == list(range(len(sizes)))
    return list(sizes.values())


@given(st.lists(st.integers(1, 40), min_size=1, max_size=10))
def test_best_fit_sequence_has_minimum_slack(lengths):
    longest, *others = sorted(lengths, reverse=True)
    subset_sums = (
        longest + sum(c)
        for size in range(len(lengths))
        for c in combinations(others, size)
    )
    best_fit = packing.find_best_fit_sequence(Counter([longest, *others]), 40)
    assert best_fit <= Counter(lengths)
    assert sum(best_fit.elements()) == max(
        total for total in subset_sums if total <= 40
    )


@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**12)))
def test_plan_uses_each_piece_exactly_once_at_any_scale(counts):
    planned_counts = Counter()
    for pieces, num_sequences in packing.plan_sequences(counts, 64):
        assert sum(pieces.elements()) <= 64
        planned_counts.update(
            {length: count * num_sequences for length, count in pieces.items()}
        )
    assert planned_counts == counts


def test_fills_sequences_when_first_fit_is_suboptimal(spark, without_broadcasts):
    length_col = F.element_at(
        F.lit([5, 4, 3, 3, 3, 2]), (F.col("id") % 6 + 1).cast("int")
    )
    pieces_df = spark.range(600).withColumns(
        {"length": length_col, "offset": F.lit("replaced")}
    )
    packed_df = packing.pack_pieces(pieces_df, 10)
    assert validate_sequence_sizes(packed_df) == [10] * 200
    assert packed_df.columns == ["id", "length", "sequence_id", "offset"]


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError):
        packing.pack_pieces(
            spark.range(1).select(F.lit(length).cast("long").alias("length")), 10
        )


def test_every_token_is_packed_exactly_once_on_edge_cases(spark, corpus):
    packed_df = queries.packed_sequences(spark, corpus(make_edge_case_documents()))
    expected = []
    for doc_id, text, _ in make_edge_case_documents():
        ids = [*brute_force.encode_text(TOKENIZER, text), 1]
        for start in range(0, len(ids), 2048):
            piece = ids[start : start + 2048]
            expected.append(
                (doc_id, start, len(piece), brute_force.ids_crc32(piece), len(ids))
            )

    assert rows(packed_df.drop("sequence_id", "offset")) == sort_nulls_first(expected)
    sizes = validate_sequence_sizes(packed_df)
    assert max(sizes) == 2048 and len(sizes) <= sum(sizes) / 2048 + 2


@pytest.mark.parametrize(("text", "padding"), [("a b", 13), ("a b c", 0)])
def test_sequences_are_padded_unless_length_is_power_of_two(spark, text, padding):
    documents_df = make_documents_df(spark, [(1, text)])
    pieces_df = packing.tokenize_and_split_documents(
        documents_df, resolve_tokenizer_path(TOKENIZER), end_id=1, capacity=16
    )
    [sequence] = packing.assemble_sequences(
        packing.pack_pieces(pieces_df, 16), 16, 300
    ).collect()
    expected = [*brute_force.encode_text(TOKENIZER, text), 1, *[300] * padding]
    assert (sequence.offsets, sequence.ids) == ([0], brute_force.id_bytes(expected))
