"""What conversations share: a trie of their common beginnings."""

from __future__ import annotations

from bisect import bisect_left
from hashlib import blake2b, sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fabyield.session import checkpoint

# Distinct conversations that one call inserts.
BATCH = 1 << 13
DIGEST = 16


def two_fattest(low: int, high: int) -> int:
    """The number in (low, high] that is divisible by the largest power of two."""
    return high & -1 << (low ^ high).bit_length() - 1


class FastTrie:
    """A compacted trie of paths, with its nodes hashed at their handles.

    A path is the list of its prefixes' digests, beginning with the empty
    prefix. A node stands for the edge that leads to it: the prefixes of path
    ``rep`` that are longer than ``start`` and up to ``end`` turns long. Its
    handle is the prefix of two-fattest length on that edge, so a path's way
    through the trie is found by a binary search over lengths, with one look-up each.
    """

    def __init__(self, paths: list[list[bytes]]):
        self.paths = paths
        self.start, self.end, self.rep, self.above = [-1], [0], [0], [-1]
        self.handles: dict[bytes, int] = {}
        self.edges: dict[bytes, int] = {}  # by the first prefix on the edge

    def _add(self, start: int, end: int, rep: int, above: int) -> int:
        node = len(self.end)
        for column, value in zip((self.start, self.end, self.rep, self.above), (start, end, rep, above)):
            column.append(value)
        self._hash(node)
        return node

    def _hash(self, node: int) -> None:
        path = self.paths[self.rep[node]]
        self.handles[path[two_fattest(self.start[node], self.end[node])]] = node
        self.edges[path[self.start[node] + 1]] = node

    def exit(self, path: list[bytes]) -> tuple[int, int]:
        """The node on whose edge ``path`` leaves the trie or ends, and the length that both share."""
        node, low, high = 0, 0, len(path) - 1
        while low < high:
            middle = two_fattest(low, high)
            if (hit := self.handles.get(path[middle])) is None:
                high = middle - 1
            else:
                node, low = hit, self.end[hit]
        if self._holds(node, path, self.end[node]) and self.end[node] + 1 < len(path):
            node = self.edges.get(path[self.end[node] + 1], node)
        most = min(self.end[node], len(path) - 1)
        lengths = range(self.start[node] + 1, most + 1)
        return node, self.start[node] + bisect_left(lengths, True, key=lambda n: not self._holds(node, path, n))

    def _holds(self, node: int, path: list[bytes], length: int) -> bool:
        return length < len(path) and self.paths[self.rep[node]][length] == path[length]

    def insert(self, k: int) -> int:
        """The node at which path ``k`` ends, after splitting the edge that it leaves and adding what is new."""
        path = self.paths[k]
        node, shared = self.exit(path)
        if shared < self.end[node]:
            # The upper part of the edge becomes a node of its own.
            del self.handles[self.paths[self.rep[node]][two_fattest(self.start[node], self.end[node])]]
            upper = self._add(self.start[node], shared, self.rep[node], self.above[node])
            self.start[node], self.above[node] = shared, upper
            self._hash(node)
            node = upper
        if shared == len(path) - 1:
            return node
        return self._add(shared, len(path) - 1, k, node)


def prefix_digests(turns: bytes) -> list[bytes]:
    """The digest of every prefix of a path of turn digests, from the empty one on."""
    found = [b""]
    for i in range(0, len(turns), DIGEST):
        found.append(blake2b(found[-1] + turns[i : i + DIGEST], digest_size=DIGEST).digest())
    return found


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common at their beginning."""
    pairs = zip(*(np.frombuffer(x, f"V{DIGEST}").tolist() for x in (a, b)))
    return next((n for n, (x, y) in enumerate(pairs) if x != y), min(len(a), len(b)) // DIGEST)


def batch_nodes(paths: list[bytes], sizes: list[list[int]], members: list[int], firsts: list[int | None], before: bytes | None, after: bytes | None) -> list[tuple]:
    """The trie nodes of one batch of distinct paths in order, with this batch's share of every count.

    ``before`` and ``after`` are the paths next to the batch. What the path
    before has too is counted there: those nodes add their members here, but
    neither themselves nor their text. So shares of a node sum up to its whole.
    """
    prefixes = [prefix_digests(path) for path in paths]
    trie = FastTrie(prefixes)
    ends = [trie.insert(k) for k in range(len(paths))]
    counted = -1 if before is None else shared_turns(before, paths[0])
    n = len(trie.end)
    convs, first, children, leaves, saved = [0] * n, [None] * n, [0] * n, [0] * n, [0] * n
    for node, count, conv in zip(ends, members, firsts):
        convs[node], first[node] = count, conv
    longest = ends[-1] if after is not None and after.startswith(paths[-1]) else None  # goes on in the next batch
    rows = []
    inner = set(trie.above)
    for node in sorted(range(n), key=trie.end.__getitem__, reverse=True):
        path, size, above = prefixes[trie.rep[node]], sizes[trie.rep[node]], trie.above[node]
        if node not in inner and node != longest:
            leaves[node] = 1
        below = children[node]
        for depth in range(trie.end[node], trie.start[node], -1):
            new = depth > counted or path[depth] != prefixes[0][depth]
            if depth:
                saved[node] += (convs[node] - new) * size[depth - 1]
            rows.append((path[depth], path[depth - 1] if depth else None, depth, first[node], convs[node], below, leaves[node], saved[node]))
            below = int(new)
        if above >= 0:
            convs[above] += convs[node]
            first[above] = min((x for x in (first[above], first[node]) if x is not None), default=None)
            children[above] += below
            leaves[above] += leaves[node]
            saved[above] += saved[node]
    return rows


def prefix_trie(chats: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The trie of all conversations' beginnings, and where each conversation ends in it.

    ``chats`` has one row for each conversation: ``conv_id`` and ``turns``, an
    array of ``(role, text)`` in order. Equal beginnings are one node, named by
    the digest ``node``. The first frame has a row for each node:

    * ``node, parent, depth``: its digest, its parent's, and its number of turns;
    * ``conv_id, parent_conv_id``: the smallest conversation that begins with it, and the parent's;
    * ``n_convs, n_children``: conversations that begin with it, and nodes one turn longer;
    * ``n_leaves``: nodes without children in its subtree, itself included;
    * ``saved_chars``: characters that need not be stored or read again: in its
      subtree, each node's last text once for every conversation but one.

    The second frame has ``conv_id`` and ``node`` for each conversation.

    Null turns are an empty conversation, which ends at the root; a null role or
    text is empty. Each row counts as a conversation, repeated or not; those
    without ``conv_id`` count, but name no node. Other columns aren't read.

    Copies are counted first. The distinct conversations are put in order and
    dealt to calls of a fixed number of neighbours, so a beginning that very many
    share is spread over many tasks. Each call inserts its batch into a trie
    of its own; only nodes at the border of two calls have to be added up.
    """

    def marked(turn):
        role, text = (F.coalesce(turn[c].cast("string"), F.lit("")) for c in ("role", "text"))
        named = F.concat(F.length(role).cast("string"), F.lit(" "), role, text)
        return F.struct(F.unhex(F.md5(named)).alias("mark"), F.length(text).alias("size"))

    turns = chats.select("conv_id", F.transform("turns", marked).alias("t"))
    turns = turns.withColumns({"mark": F.coalesce("t.mark", F.array()), "size": F.coalesce("t.size", F.array())})

    @F.pandas_udf("struct<path binary, node binary>")
    def joined(marks: pd.Series) -> pd.DataFrame:
        paths = [b"".join(x) for x in marks]
        return pd.DataFrame({"path": paths, "node": [prefix_digests(path)[-1] for path in paths]})

    members = checkpoint(turns.select("conv_id", joined("mark").alias("p"), "size").select("conv_id", "p.path", "p.node", "size"), "conversations")
    distinct = members.groupBy("path").agg(F.first("size").alias("size"), F.count("*").alias("n"), F.min("conv_id").alias("first"))
    ordered = distinct.repartitionByRange("path").sortWithinPartitions("path")
    ordered = checkpoint(ordered.withColumn("at", F.monotonically_increasing_id()).withColumn("batch", F.expr(f"at DIV {BATCH}")), "ordered-conversations")
    # One row for each batch, with the paths next to it.
    row = Window.orderBy("batch")
    borders = ordered.groupBy("batch").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    borders = borders.select("batch", F.lag("high").over(row).alias("before"), F.lead("low").over(row).alias("after"))

    def insert(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("path")
        columns = [rows.column(c).to_pylist() for c in ("path", "size", "n", "first")]
        found = batch_nodes(*columns, rows.column("before")[0].as_py(), rows.column("after")[0].as_py())
        return pa.table([pa.array(x, t) for x, t in zip(zip(*found), types)], names)

    names = ["node", "parent", "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"]
    types = [pa.binary()] * 2 + [pa.int64()] * 6
    schema = "node binary, parent binary, " + ", ".join(f"{name} long" for name in names[2:])
    shares = ordered.join(borders, "batch").groupBy("batch").applyInArrow(insert, schema)
    sums = [F.sum(name).alias(name) for name in names[4:]]
    nodes = checkpoint(shares.groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *sums), "trie")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent", "left"), members.select("conv_id", "node")


def end_digests(members: DataFrame) -> DataFrame:
    """For each node at which conversations end, SHA-256 of their ids in order, joined by commas: ``node, ends_sha256``.

    The ids of a node pass through one task, since the digest is sequential,
    but as a sorted stream of which only one batch is held.
    """

    def run(batches):
        node, digest = None, None
        for batch in batches:
            found = []
            for at, conv in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
                if at != node:
                    if node is not None:
                        found.append((node, digest.hexdigest()))
                    node, digest = at, sha256(str(conv).encode())
                else:
                    digest.update(f",{conv}".encode())
            if found:
                yield pa.record_batch([pa.array(x) for x in zip(*found)], ["node", "ends_sha256"])
        if node is not None:
            yield pa.record_batch([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

    ids = members.where("conv_id IS NOT NULL").select("node", F.col("conv_id").cast("long"))
    return ids.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(run, "node binary, ends_sha256 string")
