import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))

from made_up import words

# Columns that operators use inside; input tables may have them too.
CLASHING = ["ids", "score", "epoch", "bits", "component", "size", "digest", "next", "range", "label", "rows", "types", "epochs", "cut", "_row", "_doc"]


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from ``{doc_id: text}`` or rows of them, with columns whose names clash with the operators' own."""

    def make(rows):
        rows = list(rows.items()) if isinstance(rows, dict) else rows
        data = [(i, t, "en", "s", None if t is None else len(t), *["x"] * len(CLASHING)) for i, t in rows]
        schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in CLASHING)
        return spark.createDataFrame(data, schema)

    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    """Rows with nulls, empty and very long texts, repeated rows, and texts of white space or other scripts."""
    long = words(1, 60_000)
    rows = [
        (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, long), (6, long), (6, long), (7, "a" * 30_000),
        (None, "no id here"), (None, None), (8, "日本語 テキスト 😀 é"), (9, words(2, 80)), (10, words(2, 80) + " more"),
    ]
    return make_docs(rows)
