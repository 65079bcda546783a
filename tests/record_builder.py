"""Small tables of unit records built by the tests (all values are made up for the tests)."""

import datetime as dt
import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

SCHEMA = pa.schema([("unit_id", pa.int64()), ("tested_at", pa.timestamp("us")), ("label", pa.int32()), ("readings", pa.list_(pa.float64()))])
START = dt.datetime(2021, 1, 1)


def write_records(folder, readings, labels=None, ids=None, hours=None, name="unit_records"):
    """One unit for each row of ``readings``; NaN is a missing reading."""
    n = len(readings)
    ids = list(range(1, n + 1)) if ids is None else ids
    times = [START + dt.timedelta(hours=float(h)) for h in (hours if hours is not None else range(n))]
    rows = [[None if np.isnan(x) else float(x) for x in row] for row in readings]
    os.makedirs(folder, exist_ok=True)
    labels = [-1] * n if labels is None else [int(y) for y in labels]
    pq.write_table(pa.table([ids, times, labels, rows], schema=SCHEMA), f"{folder}/{name}.parquet")
    return folder
