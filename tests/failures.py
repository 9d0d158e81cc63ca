"""Fault injection for table writes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from wattledger.sources.warehouse import Table


@contextmanager
def stopped_at(table_name: str) -> Iterator[None]:
    """Make every write to ``table_name`` fail, and assert that the enclosed job raises the injected error."""
    original_write = Table._write

    def patched_write(table: Table, *args, **kwargs) -> str:
        if table.location.endswith(f"/{table_name}"):
            raise InterruptedError("stopped by the test")
        return original_write(table, *args, **kwargs)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        monkeypatch.setattr(Table, "_write", patched_write)
        yield
