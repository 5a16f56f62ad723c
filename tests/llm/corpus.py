"""A small test corpus covering edge-case rows. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing tion".split(),
    "es": "ción os as ñ ue ie ra do mente que ó ll".split(),
    "de": "sch ung ein ch keit ß ü ö tz pf ver ge".split(),
}
# The operators' internal and output column names. Extra input columns with these names
# must not affect the results.
CLASHING_COLUMNS = (
    "row row_key key data start end length offset count label fingerprint blob_id findings score "
    "lang_pred n_words n_hit spans kept ids sequence_id payload original range head tail bytes"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "  ",
    "one",
    "ONE two",
    "12345 !!!",
    "İstanbul ÉCOLE Kelvin K é 😀 漢字 \x00 end",
    "it's <|endoftext|> here,  twice\n\n\nspaced   out ",
]


class Document(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate deterministic synthetic text from the language's syllables."""
    rng = random.Random(f"{seed} {lang}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(word + rng.choice(["", "", "", "", ",", "."]) for word in words)


def make_edge_case_documents() -> list[Document]:
    """Build regular documents, assorted duplicates, a very long text, and null and duplicate IDs."""
    base_documents = [
        Document(i, generate_text(i, 40 + 23 * i, lang), lang)
        for i, lang in enumerate([*SYLLABLES] * 10)
    ]
    passage = generate_text(900, 70)
    return [
        *base_documents,
        *(Document(100 + i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)),
        Document(200, base_documents[3].text),
        Document(201, base_documents[3].text.replace(" ", "\n ")),
        Document(202, base_documents[27].text + " erin"),
        Document(203, base_documents[27].text.upper()),
        Document(204, f"{generate_text(204, 50)} {passage}"),
        Document(205, f"{passage} {generate_text(205, 30_000)} {passage}"),
        Document(-7, None, None),
        base_documents[6],
        base_documents[6],
        Document(9, generate_text(300, 60)),
        Document(None, generate_text(301, 60)),
        Document(None, base_documents[12].text),
    ]


def make_arrow_table(rows: Iterable[tuple], **types: pa.DataType) -> pa.Table:
    """Build an Arrow table with the given column names and types, plus `CLASHING_COLUMNS`."""
    table = pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
    for name in CLASHING_COLUMNS:
        table = table.append_column(name, pa.repeat("extra", len(table)))
    return table


def make_documents_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from (doc_id, text) or (doc_id, text, lang) rows."""
    documents = (Document(*row) for row in rows)
    return make_arrow_table(
        documents, doc_id=pa.int64(), text=pa.string(), lang=pa.string()
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Return `make_documents_table(rows)` as a DataFrame with at most three partitions."""
    return spark.createDataFrame(make_documents_table(rows)).coalesce(3)


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
