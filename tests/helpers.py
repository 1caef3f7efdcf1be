"""Small helpers shared by the tests."""

from __future__ import annotations

import os


def data_root() -> str:
    """The folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


def rows(df, *cols):
    """Collected rows as plain tuples, in the DataFrame's order."""
    selected = df.select(*cols) if cols else df
    return [tuple(r) for r in selected.collect()]
