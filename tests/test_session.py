"""Stored intermediate tables go when the process ends, whether or not its session was stopped."""

import os
import subprocess
import sys
from pathlib import Path

JOB = """
import sys
from fabyield.session import build_session, checkpoint
spark = build_session(master="local[1]", conf={"spark.checkpoint.dir": sys.argv[1]})
assert checkpoint(spark.range(3), "numbers").count() == 3
spark.stop()
"""


def test_work_files_go_after_the_session_was_stopped(scratch):
    env = os.environ | {"PYTHONPATH": str(Path(__file__).resolve().parents[1])}
    subprocess.run([sys.executable, "-c", JOB, scratch], env=env, check=True, timeout=300)
    left = [name for _, _, names in os.walk(scratch) for name in names]
    assert left == []
