from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import settings

from tests.llm.corpus import make_documents_table, make_arrow_table

settings.register_profile("corpus", deadline=None, database=None, derandomize=True)
settings.load_profile("corpus")


@pytest.fixture
def corpus(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a function that writes corpus tables to a new directory; omitted tables are empty."""

    def write_corpus(
        documents: Sequence = (), pages: Sequence = (), benchmark: Sequence = ()
    ) -> str:
        data_dir = tmp_path_factory.mktemp("corpus")
        tables = {
            "documents": make_documents_table(documents),
            "pages": make_arrow_table(
                pages, page_id=pa.int64(), url=pa.string(), html=pa.string()
            ),
            "benchmark": make_arrow_table(
                benchmark, item_id=pa.int64(), text=pa.string()
            ),
        }
        for name, table in tables.items():
            pq.write_table(table, data_dir / f"{name}.parquet")
        return str(data_dir)

    return write_corpus
