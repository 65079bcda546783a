"""Label log text: an outcome and a quoted day-first time per unit line.

``-1 "05/07/2021 04:58:00"``: -1 is pass, 1 is fail, a rare 0 an unknown
outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fabyield.functions import text

PASS = -1
FAIL = 1


def label_fields(unit_lines: DataFrame) -> DataFrame:
    """Adds ``label`` (NULL if the first token is not an integer), ``time_text`` and ``bad``.

    ``bad`` marks a line whose first token is not an integer or whose rest is
    not a valid dd/MM/yyyy HH:mm:ss time in double quotes.
    """
    # One column after the other, so that each is worked out once and not again in every use.
    split = unit_lines.withColumn("_fields", text.first_and_rest(F.col("line")))
    split = split.select(*unit_lines.columns, F.col("_fields")[0].alias("_first"), F.coalesce(F.get("_fields", F.lit(1)), F.lit("")).alias("_rest"))
    label = F.when(text.is_integer_token(F.col("_first")), F.col("_first").try_cast("bigint"))
    fields = split.withColumn("label", label).withColumn("time_text", text.unquoted(F.col("_rest")))
    bad = (
        F.col("label").isNull()
        | ~F.col("_rest").rlike("^" + text.QUOTED_TIME_PATTERN + "$")
        | text.parse_time(F.col("time_text")).isNull()
    )
    return fields.withColumn("bad", bad).drop("_first", "_rest")


def strict_label(label_col: str = "label", token_source: str = "line") -> F.Column:
    """The label, failing the job when the first token is not an integer."""
    return F.when(
        F.col(label_col).isNull(),
        F.raise_error(F.concat(F.lit("label is not an integer: "), F.col(token_source))),
    ).otherwise(F.col(label_col))
