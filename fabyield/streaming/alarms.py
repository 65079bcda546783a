"""Alarms on drifting sensors while units are still being tested.

Units arrive as a stream of records. Every column is watched by a detector of
its own, whose state holds what it has learned and two running sums: a fixed
size, however long the stream. The state and the alarms are committed with
each micro-batch, so a restart goes on where the last batch ended.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

RECORDS = "unit_id bigint, tested_at timestamp_ntz, label int, readings array<double>"
ALARMS = "pos bigint, unit_id bigint, tested_at timestamp_ntz, side string"
STATE = "last_time long, last_unit long, learned array<double>, mean double, std double, high double, low double"

# Readings from which a detector learns a sensor's level.
LEARNED = 200
# Deviation, in standard deviations, that is allowed for; and the sum of what exceeds it that raises an alarm.
SLACK = 0.5
LIMIT = 12


@dataclass
class Detector:
    """Sums up how far readings lie above and below the level that it learned."""

    learned: list[float] = field(default_factory=list)
    mean: float = 0.0
    std: float = 0.0  # 0 while it learns
    high: float = 0.0
    low: float = 0.0

    def take(self, reading: float) -> str | None:
        """The side of the alarm that this reading raises, if any. After one, the level is learned anew."""
        if not self.std:
            self.learned.append(reading)
            if len(self.learned) == LEARNED:
                if min(self.learned) < max(self.learned):
                    self.mean, self.std = float(np.mean(self.learned)), float(np.std(self.learned, ddof=1))
                self.learned = []
            return None
        z = (reading - self.mean) / self.std
        self.high, self.low = max(0.0, self.high + z - SLACK), max(0.0, self.low - z - SLACK)
        if max(self.high, self.low) <= LIMIT:
            return None
        side = "high" if self.high > LIMIT else "low"
        self.std = self.high = self.low = 0.0
        return side


def watch(key: tuple, batches: Iterable[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Feed a column's new readings to its detector in order of test, each unit once."""
    rows = pd.concat(batches).drop_duplicates("unit_id").sort_values(["tested_at", "unit_id"])
    last_time, last_unit, *known = state.get if state.exists else (-(1 << 63), 0, [], 0.0, 0.0, 0.0, 0.0)
    detector, found = Detector(list(known[0]), *known[1:]), []
    times = rows["tested_at"].to_numpy("datetime64[us]")
    for time, at, unit, reading in zip(times.astype(np.int64).tolist(), times, rows["unit_id"].tolist(), rows["value"].tolist()):
        if (time, unit) > (last_time, last_unit):  # a copy may come with the next batch
            last_time, last_unit = time, unit
            if side := detector.take(reading):
                found.append((key[0], unit, at, side))
    state.update((last_time, last_unit, detector.learned, detector.mean, detector.std, detector.high, detector.low))
    yield pd.DataFrame(found, columns=["pos", "unit_id", "tested_at", "side"])


def drift_alarms(spark: SparkSession, source_dir: str, out_dir: str, max_files: int = 4) -> DataFrame:
    """Process all records that have arrived in ``source_dir`` and return all alarms so far: pos, unit_id, tested_at, side.

    Files must arrive in order of test. How they are divided into micro-batches changes nothing.
    """
    units = spark.readStream.schema(RECORDS).option("maxFilesPerTrigger", max_files).parquet(source_dir)
    readings = units.select("unit_id", "tested_at", F.posexplode("readings").alias("pos", "value")).where("value IS NOT NULL")
    alarms = readings.groupBy(F.col("pos").cast("bigint").alias("pos")).applyInPandasWithState(
        watch, ALARMS, STATE, "append", GroupStateTimeout.NoTimeout
    )
    query = alarms.writeStream.format("parquet").option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True)
    query.start(f"{out_dir}/alarms").awaitTermination()
    return spark.read.schema(ALARMS).parquet(f"{out_dir}/alarms")
