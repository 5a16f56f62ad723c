import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from highstreet.llm import queries
from highstreet.llm.buffers import flatten
from highstreet.llm.repeated_passages import remove_repeated_passages
from highstreet.llm.suffix_sorting import (
    split_into_anchored_runs,
    find_duplicate_windows,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    make_documents_df,
    sort_nulls_first,
    make_edge_case_documents,
    generate_text,
)
from tests.support.comparing import rows

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"a", b"ab", b"\x00", b"\xffabcabcab"])
).map(b"".join)


@given(REPETITIVE_BYTES, st.integers(1, 20))
def test_radix_sort_returns_duplicate_windows_in_order(text, window):
    starts = np.arange(max(len(text) - window + 1, 0))
    duplicate_starts, is_first = find_duplicate_windows(
        np.frombuffer(text, np.uint8), starts, 0 * starts, window
    )
    counts = Counter(text[pos : pos + window] for pos in starts)
    sorted_windows = sorted((text[pos : pos + window], pos) for pos in starts)
    assert duplicate_starts.tolist() == [
        pos for content, pos in sorted_windows if counts[content] > 1
    ]
    assert is_first.sum() == sum(count > 1 for count in counts.values())


@given(st.lists(REPETITIVE_BYTES, max_size=5), st.integers(1, 12), st.integers(0, 12))
def test_each_window_belongs_to_one_run_and_equal_windows_share_an_anchor(
    texts, anchor_bytes, extra_bytes
):
    (data, offsets), window = (
        flatten(pa.array(texts, pa.binary())),
        anchor_bytes + extra_bytes,
    )
    runs = split_into_anchored_runs(data, offsets, window, anchor_bytes, seed=0)
    windows = [
        (pos, anchor)
        for start, length, anchor in zip(runs.starts, runs.lengths, runs.anchors)
        for pos in range(start, start + length - window + 1)
    ]
    assert [pos for pos, _ in windows] == [
        pos
        for start, end in zip(offsets, offsets[1:])
        for pos in range(start, end - window + 1)
    ]
    content_anchor_pairs = {
        (data[pos : pos + window].tobytes(), anchor) for pos, anchor in windows
    }
    assert len(content_anchor_pairs) == len(dict(content_anchor_pairs))


def test_removals_match_brute_force_on_edge_cases(spark, corpus, without_broadcasts):
    base_text = generate_text(700, 200)
    texts = [
        "x" * 200,
        "y" * 201,
        "ñé" * 40_000,
        base_text[:199],
        base_text[:199],
        base_text[300:500],
    ]
    texts += [
        f"<{base_text[300:500]}>",
        base_text[600:700],
        base_text[700:800],
        base_text[600:800],
    ]
    documents = [*make_edge_case_documents(), *enumerate(texts, 500)]
    result_df = queries.repeated_passage_removals(spark, corpus(documents))
    assert rows(result_df) == sort_nulls_first(
        brute_force.summarise_removed_spans(documents, 200)
    )


def test_sharded_sort_of_skewed_buckets_matches_brute_force(spark):
    rng = random.Random(0)

    def generate_noise():
        return "".join(rng.choices("abc", k=rng.randrange(14)))

    texts = [f"{generate_noise()} a common line {generate_noise()}" for _ in range(200)]
    documents = [*enumerate(texts), *[(999, generate_text(1, 20))] * 100]
    result_df = remove_repeated_passages(
        make_documents_df(spark, documents), window=20, anchor_bytes=4, bucket_bytes=200
    )
    expected = brute_force.find_repeated_spans(
        [text.encode() for _, text in documents], 20
    )
    assert [spans for _, spans in rows(result_df, "doc_id", "spans")] == expected


def test_rejects_bucket_size_too_small_for_window(spark):
    with pytest.raises(ValueError):
        remove_repeated_passages(
            make_documents_df(spark, []), window=200, bucket_bytes=399
        )
