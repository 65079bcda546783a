"""Mixing sources to target weights in a tree of domains, languages and sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fabyield.llm.tables import read_table
from fabyield.session import checkpoint, discard

LEVELS = ("domain", "lang", "source")
# Shares among siblings; names that aren't listed weigh 1.
WEIGHTS = {"lang": {"en": 4.0, "de": 2.0, "es": 2.0, "fr": 2.0}}
MAX_EPOCHS = 3
SEED = 17
# An epoch's order is cut in two steps: by its keys' upper 16 bits, then inside one such range.
RANGE_BITS = 16


def _weight(level: str, weights: dict[str, dict[str, float]]) -> Column:
    weight = F.lit(1.0)
    for name, value in weights.get(level, {}).items():
        weight = F.when(F.col(f"_{level}") == name, F.lit(float(value))).otherwise(weight)
    return weight


def fill(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """Split each parent's ``budget`` among its children by ``weight``, none above its ``capacity``.

    What a full child can't take goes to its siblings by weight. Going from the
    child that fills up first to the last, ``level`` is the budget per weight if
    all children before are full; the highest level is the one that holds.
    """
    before = Window.partitionBy(*parents).orderBy(F.col("capacity") / F.col("weight"), "name")
    spent = F.coalesce(F.sum("capacity").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(before.rowsBetween(0, Window.unboundedFollowing))
    level = nodes.where("weight > 0").withColumn("level", (F.col("budget") - spent) / open_weight)
    best = F.max("level").over(Window.partitionBy(*parents))
    return level.withColumn("budget", F.least("capacity", F.col("weight") * best)).drop("level")


def leaf_budgets(leaves: DataFrame, weights: dict[str, dict[str, float]], total: float | None, max_epochs: int) -> DataFrame:
    """The token budget of each leaf of the tree, from ``leaves`` with its path and its ``tokens``.

    A node can take ``max_epochs`` times the tokens below it. The budget goes
    from the root down, so a leaf's shortage is made up by the sources beside it
    while they last, then by other languages, and only then by other domains.
    """
    path = [f"_{level}" for level in LEVELS]
    leaves = leaves.withColumn("capacity", F.col("tokens") * float(max_epochs))
    for level in LEVELS:
        leaves = leaves.withColumn(f"{level}_weight", _weight(level, weights))
    leaves = leaves.where(" AND ".join(f"{level}_weight > 0" for level in LEVELS))
    root = leaves.agg(F.least(F.sum("capacity"), F.lit(float(total)) if total is not None else F.sum("tokens")).alias("budget"))
    budgets = root.withColumn("_root", F.lit(0))
    for depth, level in enumerate(LEVELS):
        parents = ["_root", *path[:depth]]
        nodes = (
            leaves.withColumn("_root", F.lit(0))
            .groupBy(*parents, path[depth])
            .agg(F.sum("capacity").alias("capacity"), F.first(f"{level}_weight").alias("weight"))
            .withColumn("name", F.col(path[depth]))
        )
        budgets = fill(nodes.join(budgets, parents), parents).select(*parents, path[depth], "budget")
    return leaves.select(*path, "tokens").join(budgets.drop("_root"), path)


def mix(
    docs: DataFrame,
    domain: Column,
    weights: dict[str, dict[str, float]] = WEIGHTS,
    total: float | None = None,
    max_epochs: int = MAX_EPOCHS,
    tokens: Column | None = None,
    seed: int = SEED,
    epoch: str = "epoch",
) -> DataFrame:
    """The rows of ``docs`` chosen for the mixture, once for each epoch that uses them.

    The tree's levels are ``domain`` and the columns ``lang`` and ``source``; a
    null is a name of its own. ``weights`` has the shares among siblings by level
    and name. ``total`` is the number of tokens wanted, by default as many as there
    are. ``tokens`` counts a row's tokens, by default a quarter of its bytes, rounded up;
    null texts have none.

    Each epoch puts a leaf's documents into another order, seeded by ``seed``. A leaf takes
    whole epochs, then the beginning of the next one as far as its budget
    reaches. Rows equal in id and text are taken or left together. The result has the columns
    of ``docs`` and the epoch's number under the name ``epoch``, which replaces a column of that name. All others stay as they are.

    A leaf may hold any share of the rows: its last epoch is cut by the token
    sums of ranges of the order, then by the documents in the one range where
    the budget ends, so no task ever sorts a whole leaf.
    """
    path = [f"_{level}" for level in LEVELS]
    size = tokens if tokens is not None else F.ceil(F.octet_length("text") / 4)
    kept = [c for c in docs.columns if c != epoch]
    marked = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in kept)).alias("_doc"),  # apart from the names used here
        *(F.coalesce(c.cast("string"), F.lit("")).alias(name) for name, c in zip(path, (domain, F.col("lang"), F.col("source")))),
        F.xxhash64("doc_id", "text").alias("_row"),
        F.coalesce(size, F.lit(0)).cast("long").alias("_tokens"),
    )
    narrow = checkpoint(marked.drop("_doc"), "mix-rows")
    leaves = narrow.groupBy(*path).agg(F.sum("_tokens").alias("tokens"))
    whole = F.floor(F.col("budget") / F.col("tokens"))
    leaves = checkpoint(
        leaf_budgets(leaves.where("tokens > 0"), weights, total, max_epochs)
        .withColumn("epochs", whole)
        .withColumn("rest", F.col("budget") - F.col("epochs") * F.col("tokens")),
        "mix-leaves",
    )
    key = F.xxhash64(F.lit(seed), F.col("epochs") + 1, F.col("_row"))
    keyed = narrow.join(leaves, path).withColumn("key", key).withColumn("range", F.shiftright("key", 64 - RANGE_BITS))
    in_leaf = Window.partitionBy(*path)
    ranges = (
        keyed.groupBy(*path, "range", "rest")
        .agg(F.sum("_tokens").alias("sum"))
        .withColumn("upto", F.sum("sum").over(in_leaf.orderBy("range")))
        .where("upto > rest")
        .groupBy(*path)
        .agg(F.min(F.struct("range", (F.col("upto") - F.col("sum")).alias("before"))).alias("last"))
    )
    cuts = (
        keyed.join(ranges.select(*path, "last.range", "last.before"), [*path, "range"])
        .withColumn("upto", F.col("before") + F.sum("_tokens").over(in_leaf.orderBy("key")))
        .where("upto > rest")
        .groupBy(*path)
        .agg(F.min("key").alias("cut"))
    )
    cuts = checkpoint(leaves.join(cuts, path, "left").select(*path, "epochs", "cut"), "mix-cuts")
    discard(narrow, leaves)
    taken = F.col("epochs") + F.coalesce((key < F.col("cut")).cast("int"), F.lit(0))
    return (
        marked.join(cuts, path)
        .withColumn("_taken", taken)
        .where("_taken > 0")
        .withColumn("_epoch", F.explode(F.sequence(F.lit(1), F.col("_taken").cast("int"))))
        .select(*(F.col(f"_doc.`{c}`") for c in kept), F.col("_epoch").alias(epoch))
    )


def source_domain() -> Column:
    """One of four domains for each source, for corpora that don't name domains: sources are dealt out by their names' hash."""
    return F.concat(F.lit("domain-"), F.pmod(F.crc32("source"), F.lit(4)))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a mixture weighted by language, with the epochs that use them."""
    docs = read_table(spark, folder, "documents").withColumn("domain", source_domain())
    return mix(docs, F.col("domain")).select("doc_id", "domain", "lang", "source", "epoch")
