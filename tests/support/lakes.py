"""Helpers to seed a lakehouse, inspect its tables and inject write failures."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest

from starwright.schemas import DIMENSIONS, Dimension
from starwright.sources.lakehouse import Lakehouse
from starwright.sources.storage import Folder
from tests.support.rows import bag, make_df


def reopen_lakehouse(lake: Lakehouse) -> Lakehouse:
    """Simulate a restart by reopening the lakehouse with only its persisted state."""
    return Lakehouse(lake.spark, lake.root, lake.prefix)


def store_members(lake: Lakehouse, dimension: Dimension, *rows: tuple) -> None:
    """Overwrite the dimension with ``rows`` of (surrogate key, business key, any attributes)."""
    lake.dimension(dimension).replace(make_df(dimension.schema, rows))


def store_facts(lake: Lakehouse, *rows: tuple) -> None:
    """Overwrite the fact table with ``rows`` of medal plus athlete, date, event and team keys."""
    lake.fact.rewrite(make_df(lake.fact.schema, rows))


def get_table_versions(lake: Lakehouse) -> list[int]:
    """Return the core table versions, which stay the same only if no table is written."""
    return [table.snapshot().version for table in lake.core_tables()]


def gold(lake: Lakehouse) -> list[Counter]:
    return [
        bag(table.read()) for table in (*map(lake.dimension, DIMENSIONS), lake.fact)
    ]


def local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


@contextmanager
def stopping_at(table: str) -> Iterator[None]:
    """Inject a failure between writing and committing ``table``, and expect the block to raise."""
    original_publish = Folder.publish_text

    def publish_or_fail(folder: Folder, name: str, text: str) -> None:
        if folder.path.endswith(f"/{table}"):
            raise InterruptedError("stopped by the test")
        original_publish(folder, name, text)

    with patch.object(Folder, "publish_text", publish_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
