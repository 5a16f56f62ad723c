import pytest

from highstreet.llm.exact_dedup import MODULI, find_exact_duplicates
from tests.llm.corpus import make_documents_df, generate_text
from tests.support.comparing import rows

RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def test_keeps_one_row_per_group_by_longest_text_then_lowest_id(spark):
    documents = [
        (1, "ab"),
        (3, "a b"),
        (2, "a\tb"),
        (None, " ab"),
        (4, "a b"),
        (5, None),
    ]
    documents += [(6, "\n"), (7, "x"), (7, "x")]
    assert rows(
        find_exact_duplicates(make_documents_df(spark, documents)), *RESULT_COLUMNS
    ) == [
        (None, 2, 4, False),
        (1, 2, 4, False),
        (2, 2, 4, True),
        (3, 2, 4, False),
        (4, 4, 1, True),
        (5, 6, 2, False),
        (6, 6, 2, True),
        (7, 7, 2, False),
        (7, 7, 2, True),
    ]


@pytest.mark.parametrize("moduli", [MODULI, (2,)], ids=["strong", "colliding"])
def test_chunk_boundaries_and_hash_collisions_do_not_change_groups(spark, moduli):
    texts = [
        f"{generate_text(1, 20, 'es')} {suffix}" for suffix in ("abc", "bca", "cab")
    ]
    whitespace_variants = ["  " + text.replace(" ", " \r\n") for text in texts[:2]]
    documents_df = make_documents_df(spark, enumerate([*texts, *whitespace_variants]))
    result_df = find_exact_duplicates(documents_df, chunk_bytes=7, moduli=moduli)
    assert rows(result_df, "doc_id", "keep_id") == [
        (0, 3),
        (1, 4),
        (2, 2),
        (3, 3),
        (4, 4),
    ]


def test_large_group_is_compared_in_shards(spark, without_broadcasts):
    documents = [(doc_id, "ba" if doc_id == 500 else "ab") for doc_id in range(1000)]
    result_df = find_exact_duplicates(make_documents_df(spark, documents), moduli=(2,))
    assert rows(result_df.filter("kept"), "doc_id", "group_size") == [
        (0, 999),
        (500, 1),
    ]
