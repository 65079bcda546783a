"""Small landing tables built by the tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq


def write_landing(root: str, files: list[dict], matrix: dict[int, list[str]], labels: dict[int, list[str]]) -> str:
    """Write export_files, matrix_lines and label_lines under ``root``.

    ``files`` rows need file_id, export_id, kind; received_at defaults to a
    time increasing with file_id. ``matrix`` and ``labels`` map a file id to
    its lines in order (line_no is the list index).
    """
    os.makedirs(root, exist_ok=True)
    base = dt.datetime(2023, 1, 1)
    reg = {
        "file_id": [f["file_id"] for f in files],
        "export_id": [f["export_id"] for f in files],
        "kind": [f["kind"] for f in files],
        "path": [f.get("path", f"landing/test/{f['file_id']}.txt") for f in files],
        "site": [f.get("site", "site-a") for f in files],
        "received_at": [f.get("received_at", base + dt.timedelta(hours=f["file_id"])) for f in files],
        "declared_lines": [f.get("declared_lines") for f in files],
    }
    schema = pa.schema(
        [
            ("file_id", pa.int64()), ("export_id", pa.int64()), ("kind", pa.string()), ("path", pa.string()),
            ("site", pa.string()), ("received_at", pa.timestamp("us")), ("declared_lines", pa.int32()),
        ]
    )
    pq.write_table(pa.table(reg, schema=schema), f"{root}/export_files.parquet")
    for name, table in (("matrix_lines", matrix), ("label_lines", labels)):
        fid, no, text = [], [], []
        for f, lines in table.items():
            for i, line in enumerate(lines):
                fid.append(f)
                no.append(i)
                text.append(line)
        t = pa.table(
            {"file_id": pa.array(fid, pa.int64()), "line_no": pa.array(no, pa.int64()), "line": pa.array(text, pa.string())}
        )
        pq.write_table(t, f"{root}/{name}.parquet")
    return root


# The hand-checked ten-unit case: five columns, readings and outcomes.
FX4_MATRIX = [
    "1 5 10 7 NaN",
    "2 NaN 20 7 NaN",
    "3 5 NaN 7 NaN",
    "4 5 40 7 NaN",
    "5 NaN 50 7 NaN",
    "6 5 60 7 NaN",
    "7 5 70 7 NaN",
    "8 5 80 7 NaN",
    "9 5 90 7 NaN",
    "10 5 1000 7 NaN",
]
FX4_LABELS = [
    '-1 "30/01/2020 08:00:00"',
    '-1 "31/01/2020 23:59:59"',
    '1 "01/02/2020 00:00:00"',
    '-1 "01/02/2020 00:00:00"',
    '-1 "02/02/2020 09:00:00"',
    '-1 "29/02/2020 09:00:00"',
    '-1 "03/04/2020 09:00:00"',
    '-1 "04/04/2020 09:00:00"',
    '1 "05/04/2020 09:00:00"',
    '1 "12/04/2020 09:00:00"',
]


def fx4(root: str, matrix_lines=None, label_lines=None) -> str:
    files = [
        {"file_id": 11, "export_id": 1, "kind": "matrix"},
        {"file_id": 12, "export_id": 1, "kind": "labels"},
    ]
    return write_landing(
        root, files, {11: matrix_lines or FX4_MATRIX}, {12: label_lines or [ln + "\r" for ln in FX4_LABELS]}
    )
