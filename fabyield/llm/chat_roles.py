"""Repairing the order of speakers in chats at the least cost, and rendering them for training."""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabyield.llm.tables import read_table
from fabyield.session import checkpoint

ROLES = ("system", "user", "assistant")
# Who may speak after whom: an optional system message, then user and assistant
# in turn. "" stands for the start, and a chat must end with the assistant.
LEGAL = {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
STATES = tuple(LEGAL)
MERGE, INSERT, RELABEL = 1, 2, 3
OPEN, CLOSE, JOINT = "<|im_start|>{}\n", "<|im_end|>\n", "\n\n"


def _fillers(before: str, after: str) -> tuple[str, ...] | None:
    """The fewest empty messages that make ``after`` legal behind ``before``; None if none do."""
    paths = [(before, ())]
    for _ in STATES:
        for last, path in paths:
            if after in LEGAL[last]:
                return path
        paths = [(role, (*path, role)) for last, path in paths for role in LEGAL[last]]
    return None


def _moves(role: str | None) -> dict[tuple[str, str], tuple[int, bool, tuple[str, ...]]]:
    """For a turn marked ``role``, by the speaker before it and the one it gets: cost, whether it is merged, and the empty messages before it."""
    moves = {}
    for before in STATES:
        for new in ROLES:
            cost = 0 if role == new else RELABEL
            options = [(cost + MERGE, True, ())] if before == new else []
            if (fillers := _fillers(before, new)) is not None:
                options.append((cost + INSERT * len(fillers), False, fillers))
            if options:
                moves[before, new] = min(options, key=lambda option: option[0])
    return moves


MOVES = {role: _moves(role) for role in (*ROLES, None)}
# What each last speaker still needs: the empty messages up to a final assistant's.
ENDINGS = {s: () if s in ("", "assistant") else (*_fillers(s, "assistant"), "assistant") for s in STATES}


def _forward(roles: list[str | None], costs: dict[str, int]) -> list[dict[str, tuple[int, str]]]:
    """After each turn, by its speaker: the least cost so far, and the speaker before it."""
    steps = []
    for role in roles:
        best: dict[str, tuple[int, str]] = {}
        for (before, new), (cost, _, _) in MOVES[role].items():
            if before in costs and (new not in best or costs[before] + cost < best[new][0]):
                best[new] = (costs[before] + cost, before)
        steps.append(best)
        costs = {new: cost for new, (cost, _) in best.items()}
    return steps


def stretch_costs(roles: list[str | None]) -> list[int | None]:
    """The least cost of a stretch of turns from each speaker before it to each speaker at its end; None where there is no way."""
    ends = [_forward(roles, {before: 0})[-1] for before in STATES]
    return [end[after][0] if after in end else None for end in ends for after in STATES]


def join_stretches(costs: list[list[int | None]]) -> list[tuple[str, str]]:
    """For each stretch of one chat, the speakers before it and at its end on the cheapest way through all."""
    n, totals, back = len(STATES), {"": 0}, []
    for cost in costs:
        best: dict[str, tuple[int, str]] = {}
        for i, before in enumerate(STATES):
            for after, step in zip(STATES, cost[n * i : n * (i + 1)]):
                if before in totals and step is not None and (after not in best or totals[before] + step < best[after][0]):
                    best[after] = (totals[before] + step, before)
        back.append(best)
        totals = {after: total for after, (total, _) in best.items()}
    after = min(totals, key=lambda s: totals[s] + INSERT * len(ENDINGS[s]))
    ways = []
    for best in reversed(back):
        before = best[after][1]
        ways.append((before, after))
        after = before
    return ways[::-1]


def repair_stretch(roles: list[str | None], before: str, after: str) -> list[tuple[str, bool, tuple[str, ...], int]]:
    """For each turn, its new role, whether it joins the message before it, the empty messages put before it, and the cost."""
    steps, plan = _forward(roles, {before: 0}), []
    for role, step in zip(reversed(roles), reversed(steps)):
        last = step[after][1]
        cost, merged, fillers = MOVES[role][last, after]
        plan.append((after, merged, fillers, cost))
        after = last
    return plan[::-1]


def _kept(turns: Iterable) -> list:
    """The turns without those that repeat the one before them in every column."""
    kept = []
    for turn in turns:
        if not kept or turn["same"] != kept[-1]["same"]:
            kept.append(turn)
    return kept


def _empty(roles: Iterable[str]) -> str:
    return "".join(OPEN.format(role) + CLOSE for role in roles)


def repair(chats: DataFrame) -> DataFrame:
    """One row for each turn of every chat, with its repaired role and its part of the rendered chat.

    Returns ``conv_id, position, turn, role, new_role, merged, cost, rendered``.
    The ``rendered`` parts of a chat, joined by ``position``, are its text in
    message markup: the speakers follow ``LEGAL``, at the least total cost of
    merging a turn into the one before it, giving it another role and inserting
    empty messages.

    Turns follow ``turn``, and equal ones a fixed order; those without a number
    come first. Rows equal in all four columns count once. Roles are compared in
    lower case without outer spaces; a missing or unknown role can become any,
    at the cost of a new label. A missing text is empty. Rows without
    ``conv_id`` form one chat. Other columns aren't read.

    A chat may hold any share of the rows. Its turns are dealt out by range, so
    that several tasks each hold a stretch. A stretch is summed up as the least
    cost between each pair of speakers at its ends. These few numbers fix the
    speakers where stretches meet, and each stretch is then repaired alone.
    """
    order = ["conv_id", "turn", "role", "same"]
    rows = (
        chats.select(
            "conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("turn", "role", "text").alias("same")
        )
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("stretch"), F.monotonically_increasing_id().alias("position"))
    )
    rows = checkpoint(rows, "chat-turns")
    label = F.lower(F.trim("role"))
    stretches = rows.groupBy("conv_id", "stretch").agg(
        F.sort_array(
            F.collect_list(F.struct("position", F.when(label.isin(*ROLES), label).alias("role"), "same"))
        ).alias("turns")
    )

    @F.pandas_udf("array<int>")
    def costs(turns: pd.Series) -> pd.Series:
        return turns.map(lambda t: stretch_costs([x["role"] for x in _kept(t)]))

    @F.pandas_udf("array<struct<stretch int, before string, after string, last boolean>>")
    def ways(costs: pd.Series) -> pd.Series:
        def way(parts):
            found = join_stretches([[None if c != c else c for c in p["costs"]] for p in parts])
            return [
                {"stretch": p["stretch"], "before": a, "after": b, "last": p is parts[-1]} for p, (a, b) in zip(parts, found)
            ]

        return costs.map(lambda parts: way(list(parts)))

    @F.pandas_udf("array<struct<position long, new_role string, merged boolean, cost int, head string, tail string>>")
    def repaired(turns: pd.Series, before: pd.Series, after: pd.Series, last: pd.Series) -> pd.Series:
        def one(turns, before, after, last):
            kept, parts = _kept(turns), []
            for turn, (role, merged, fillers, cost) in zip(
                kept, repair_stretch([t["role"] for t in kept], before, after)
            ):
                head = JOINT if merged else (CLOSE if before else "") + _empty(fillers) + OPEN.format(role)
                parts.append({"position": turn["position"], "new_role": role, "merged": merged, "cost": cost, "head": head, "tail": ""})
                before = role
            if last:
                parts[-1]["tail"] = CLOSE + _empty(ENDINGS[after])
                parts[-1]["cost"] += INSERT * len(ENDINGS[after])
            return parts

        return pd.Series([one(*x) for x in zip(turns, before, after, last)])

    stretches = checkpoint(stretches.withColumn("costs", costs("turns")), "chat-stretches")
    way = (
        stretches.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("stretch", "costs"))).alias("parts"))
        .select(F.col("conv_id").alias("chat"), F.explode(ways("parts")).alias("way"))
        .select("chat", F.col("way.stretch").alias("at"), "way.before", "way.after", "way.last")
    )
    plan = stretches.join(way, F.col("conv_id").eqNullSafe(F.col("chat")) & (F.col("stretch") == F.col("at")))
    plan = plan.select(F.explode(repaired("turns", "before", "after", "last")).alias("t")).select("t.*")
    return rows.join(plan, "position").select(
        "conv_id", "position", "turn", "role", "new_role", "merged", "cost", F.concat("head", "text", "tail").alias("rendered")
    )


def rendered_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every turn of the conversations with its repaired role and rendered text."""
    return repair(read_table(spark, folder, "conversations"))
