"""Matrix lines parsed into readings, against Python's own reading of the same tokens (all lines are made up)."""

import random
import re

from fabyield.functions import text
from fabyield.sources.matrix import parsed

ODD_NUMBERS = ["+5", "5.", ".5", "-.5e+3", "+.5", "1e400", "-1e400", "1e-400", "4.9e-324", "00012", "-0", "12345678901234567890123"]
UNREADABLE = ["x", "1,5", "0x10", "Infinity", "inf", "1d", "--1", "na", "5 ", "1\v2", "\f", "é"]


def _expected(line):
    tokens = re.findall(r"[^ \t\r]+", line)
    is_number = [re.fullmatch(text.NUMBER_PATTERN, t, re.ASCII) is not None for t in tokens]
    bad = not all(n or t in text.MISSING_TOKENS for t, n in zip(tokens, is_number))
    return len(tokens), bad, [float(t) if n else None for t, n in zip(tokens, is_number)]


def _check(spark, lines):
    units = spark.createDataFrame(list(enumerate(lines)), "unit_pos long, line string")
    found = {r["unit_pos"]: (r["n_tokens"], r["bad"], r["values"]) for r in parsed(units.coalesce(1)).collect()}
    assert found == {i: _expected(line) for i, line in enumerate(lines)}


def _line(rng, tokens):
    gaps = (" ", "  ", "\t", " \t ", "\r")
    return rng.choice(("", " \t")) + "".join(rng.choice(tokens) + rng.choice(gaps) for _ in range(rng.randint(1, 40)))


def test_every_spelling_of_a_reading(spark):
    rng = random.Random(1)
    spellings = [*ODD_NUMBERS, *text.MISSING_TOKENS, *(f"{rng.gauss(0, 1000):.{k}g}" for k in range(1, 18))]
    _check(spark, [_line(rng, spellings) for _ in range(1500)])


def test_unreadable_tokens_keep_their_places(spark):
    rng = random.Random(2)
    _check(spark, [_line(rng, [*ODD_NUMBERS, *text.MISSING_TOKENS, *UNREADABLE]) for _ in range(300)])


def test_lines_are_parsed_a_batch_at_a_time(spark):
    """Lines hundreds of tokens wide are too many tokens for functions that take them one by one."""
    plan = parsed(spark.createDataFrame([(0, "1 2")], "unit_pos long, line string"))._jdf.queryExecution().toString()
    assert "MapInArrow" in plan and "transform(" not in plan
