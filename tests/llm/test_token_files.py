import io
import json
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from highstreet.llm import queries
from highstreet.llm.shard_folders import ShardFolder
from highstreet.llm.succinct import EliasFano
from highstreet.llm.token_files import TokenShard, read_token_files, write_token_files
from highstreet.llm.tokenizing import CachedWordEncoder, resolve_tokenizer_path
from tests.llm import brute_force
from tests.llm.corpus import (
    make_documents_df,
    sort_nulls_first,
    make_edge_case_documents,
    generate_text,
)
from tests.support.comparing import rows

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
FRAGMENTS = [
    *" \t\n\r\x1c\x85\xa0 .,!?;:'a1ÉΣ́漢😀",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]


@given(st.lists(st.integers(0, 50) | st.integers(0, 2**64 - 1)).map(sorted))
def test_elias_fano_round_trip(values):
    serialized = EliasFano.of(np.array(values, np.uint64)).to_bytes()
    assert (
        EliasFano.read(io.BytesIO(serialized))[np.arange(len(values))].tolist()
        == values
    )


def test_elias_fano_size_is_near_optimal():
    offsets = np.random.default_rng(0).integers(1, 2048, 50_000).cumsum()
    assert 8 * len(EliasFano.of(offsets).to_bytes()) / len(offsets) < 2.05 + np.log2(
        1024
    )


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
def test_cached_word_encoding_matches_full_text_encoding(name):
    encoder = CachedWordEncoder(
        Path(resolve_tokenizer_path(name)).read_text("utf-8"), memory_bytes=20_000
    )
    rng = np.random.default_rng(0)
    for _ in range(30):
        texts = ["".join(rng.choice(FRAGMENTS, rng.integers(30))) for _ in range(100)]
        ids, offsets = encoder.encode(pa.array(texts))
        actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
        assert actual == [brute_force.encode_text(name, text) for text in texts]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer_config = json.loads(
        Path(resolve_tokenizer_path(BYTE_LEVEL)).read_text("utf-8")
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    ids, _ = CachedWordEncoder(json.dumps(tokenizer_config)).encode(
        pa.array(["one, two.\nthree"])
    )
    assert ids.tolist() == brute_force.encode_text(BYTE_LEVEL, " one, two.\nthree")


def test_all_edge_case_documents_are_stored_in_id_order(spark, corpus):
    actual = (
        queries.stored_token_ids(spark, corpus(make_edge_case_documents()))
        .orderBy("start")
        .collect()
    )
    encoded = [
        (d.doc_id, [*brute_force.encode_text(BYTE_LEVEL, d.text), 0])
        for d in make_edge_case_documents()
    ]
    expected = sort_nulls_first(
        (i, len(ids), brute_force.ids_crc32(ids)) for i, ids in encoded
    )

    assert (
        sort_nulls_first((row.doc_id, row.n_tokens, row.ids_crc32) for row in actual)
        == expected
    )
    assert [row.doc_id for row in actual] == [row[0] for row in expected]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]


@pytest.mark.parametrize(("end_id", "id_type"), [(0, "<u2"), (70_000, "<u4")])
def test_shards_form_one_flat_array_with_random_access(
    spark, tmp_path, configure, end_id, id_type
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    doc_ids = [-(2**63), *range(0, 400, 7), 2**63 - 1]
    texts = [generate_text(doc_id, 30) for doc_id in doc_ids]
    encoded = [[*brute_force.encode_text(BYTE_LEVEL, text), end_id] for text in texts]
    documents_df = make_documents_df(spark, [*zip(doc_ids, texts)][::-1])
    output_dir = str(tmp_path)
    manifest_df = write_token_files(
        documents_df,
        output_dir,
        resolve_tokenizer_path(BYTE_LEVEL),
        end_id,
        shard_tokens=300,
    )

    shard_arrays = [
        np.fromfile(path, id_type) for path in sorted(tmp_path.glob("*.ids"))
    ]
    assert len(shard_arrays) > 8 and np.concatenate(shard_arrays).tolist() == sum(
        encoded, []
    )
    assert rows(read_token_files(spark, output_dir), "doc_id", "start", "ids") == list(
        zip(
            doc_ids,
            [0, *accumulate(map(len, encoded))],
            map(brute_force.id_bytes, encoded),
        )
    )
    shard = TokenShard(
        ShardFolder.at(spark, output_dir), manifest_df.orderBy("name").first()
    )
    assert shard.documents(2, 3)["ids"].to_pylist() == [
        brute_force.id_bytes(encoded[2])
    ]
