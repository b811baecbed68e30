"""Fixtures for the corpus tests."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from embergrid.llm import frames
from embergrid.llm.tables import SCHEMAS
from embergrid.operators import joins


@pytest.fixture
def nothing_is_small(monkeypatch):
    """Force the large-input code paths by disabling broadcasts and lowering salting thresholds."""
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    monkeypatch.setattr(joins, "PARTNERS_PER_SALT", 3)


@pytest.fixture(scope="session")
def odd_corpus_dir(small_dir, tmp_path_factory) -> str:
    """Copy the smallest corpus, adding duplicate pages and nulls in every non-ID column."""
    corpus_dir = tmp_path_factory.mktemp("odd-corpus")
    for name in SCHEMAS:
        table = pq.read_table(f"{small_dir}/{name}.parquet")
        rows = table.to_pylist()
        for start, column in enumerate(table.column_names[1:]):
            for row in rows[start::23]:
                row[column] = None
        if name == "pages":
            rows += [
                row | {"page_id": row["page_id"] + offset}
                for offset in (-99, 99)
                for row in rows
            ]
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


@pytest.fixture(scope="session")
def empty_corpus_dir(small_dir, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in SCHEMAS:
        pq.write_table(
            pq.read_table(f"{small_dir}/{name}.parquet")[:0],
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)
