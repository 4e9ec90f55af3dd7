"""The tree of all beginnings that conversations share, with what sharing them would save."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtally.operators.scan import running_count

#: Turns of a conversation that are rolled up at once, one column for each.
WIDTH = 8
TURNS = [f"t{i}" for i in range(1, WIDTH + 1)]
LEVEL = f"{WIDTH} - bit_count(grouping_id())"


def _short_hash(value: Column) -> Column:
    """The first 16 bytes of SHA-256."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def _turn_id() -> Column:
    """Equal for equal turns only: the length of the text in 4 bytes, then a hash of role and text."""
    content = F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")
    return F.concat(F.unhex(F.lpad(F.hex(F.length("text").cast("long")), 8, "0")), _short_hash(content))


def _node(level: Column) -> Column:
    """The id of the node ``level`` turns below the column ``top``."""
    path = [F.coalesce(F.when(level >= i, F.col(t)), F.lit(b"")) for i, t in enumerate(TURNS, 1)]
    return F.when(level == 0, F.col("top")).otherwise(_short_hash(F.concat("top", *path)))


def _rollup(rows: DataFrame, values: str) -> DataFrame:
    """``values`` of every beginning in a block of turn columns, from no turn (level 0) to all of them.

    A null column means that a conversation has ended, so groups that end in one are left out.
    """
    columns = ", ".join(TURNS)
    groups = rows.sparkSession.sql(
        f"SELECT top, {columns}, {LEVEL} AS level, {values} FROM {{rows}} GROUP BY top, ROLLUP({columns})", rows=rows)
    return groups.where(F.col("level").eqNullSafe(0) | F.get(F.array(*TURNS), F.col("level") - 1).isNotNull())


def _end_hashes(ends: DataFrame) -> DataFrame:
    """Per node the SHA-256 of the sorted conv_ids that end there; rows stream through, however many a node has."""

    def hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            codes = batch["node"].dictionary_encode().indices.to_numpy()
            starts = np.flatnonzero(np.diff(codes, prepend=-1))
            ids = batch["conv_id"].cast(pa.string())
            for a, b in zip(starts, [*starts[1:], len(codes)], strict=True):
                text = ",".join(ids[a:b].to_pylist())
                if batch["node"][a].as_py() == node:
                    state.update(f",{text}".encode())
                    continue
                if node is not None:
                    done.append({"node": node, "ends_sha256": state.hexdigest()})
                node, state = batch["node"][a].as_py(), hashlib.sha256(text.encode())
            yield pa.RecordBatch.from_pylist(done, schema)
        if node is not None:
            yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": state.hexdigest()}], schema)

    schema = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])
    return ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(hash_runs, "node binary, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations as a node of a tree.

    ``turns`` has conv_id, turn (a number, null first), role and text; null role and text count as
    empty. ``conversations`` may name conv_ids without any turn. A node of depth d stands for the same
    first d turns (role and text); the root has none. Returns, per node, the smallest conv_id that
    begins so, depth, parent_conv_id (the parent's conv_id; null for the root), n_convs, n_children,
    n_leaves (childless nodes in its subtree), saved_tokens (over the subtree, itself included: the
    characters of a node's last text times n_convs - 1) and ends_sha256 (of the ascending,
    comma-joined conv_ids that end there, or of the empty string).

    One ROLLUP over WIDTH turn columns aggregates all beginnings of up to WIDTH turns. Conversations
    that go on and still share their beginning continue in another block of columns, below the node
    reached. One that is alone needs no further block, as its remaining nodes form a single line.
    A second ROLLUP over the nodes, last block first, adds up the subtrees.

    Different turns with equal numbers stand in the same order in every conversation, repeated rows are
    repeated turns, and rows without a conv_id take no part. Without conversations there is no node. Other columns are ignored.
    """
    clean = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]).select("conv_id", "turn", _turn_id().alias("id"))
    clean = running_count(clean, ["conv_id"], ["turn", "id"], "depth").select("conv_id", "depth", "id").checkpoint()
    ids = clean.select("conv_id", "depth")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id IS NOT NULL").select("conv_id", F.lit(0).cast("long")))
    live = ids.groupBy("conv_id").agg(F.max("depth").alias("length")).withColumn("top", F.lit(b""))

    blocks, ends, lines = [], [], []
    while True:
        start = len(blocks) * WIDTH
        columns = [F.max(F.when(F.col("depth") == start + i, F.col("id"))).alias(t) for i, t in enumerate(TURNS, 1)]
        block = clean.where(F.col("depth").between(start + 1, start + WIDTH)).groupBy("conv_id").agg(*columns)
        reached = _node(F.least(F.col("length") - start, F.lit(WIDTH)))
        wide = live.join(block, "conv_id", "left").withColumn("node", reached).checkpoint()
        level = F.col("level")
        nodes = _rollup(wide, "min(conv_id) AS conv_id, count(*) AS n_convs, max(length) AS longest")
        nodes = nodes.where((level > 0) | F.lit(not blocks)).withColumns(
            {"node": _node(level), "parent": F.when(level > 0, _node(level - 1)), "depth": level + start}).checkpoint()
        blocks.append(nodes)
        ends.append(wide.where(F.col("length") <= start + WIDTH).select("node", "conv_id"))
        shared = nodes.where((level == WIDTH) & (F.col("n_convs") > 1)).select("node", F.lit(True).alias("shared"))
        onward = wide.where(F.col("length") > start + WIDTH).select("conv_id", "length", "node").join(shared, "node", "left")
        lines.append(onward.where("shared IS NULL").select(
            "conv_id", "length", F.explode(F.sequence(F.lit(start + WIDTH + 1).cast("long"), "length")).alias("depth")))
        live = onward.where("shared").select("conv_id", "length", F.col("node").alias("top"))
        if live.isEmpty():
            break

    below, subtrees = None, []
    for nodes in reversed(blocks):
        # A lone conversation that goes on beyond the block has one leaf there.
        alone = (F.col("level") == WIDTH) & (F.col("n_convs") == 1)
        characters = F.conv(F.hex(F.substring(F.get(F.array(*TURNS), F.col("level") - 1), 1, 4)), 16, 10).cast("long")
        own = nodes.select("top", *TURNS, "node", ((F.col("longest") == F.col("depth")) | alone).cast("long").alias("leaves"),
                           F.coalesce((F.col("n_convs") - 1) * characters, F.lit(0)).alias("saved"))
        if below is not None:
            own = own.unionByName(own.drop("leaves", "saved").join(below, "node"))
        sums = _rollup(own, "sum(leaves) AS leaves, sum(saved) AS saved").withColumn("node", _node(F.col("level"))).checkpoint()
        subtrees.append(sums.where((F.col("level") > 0) | F.lit(nodes is blocks[0])).select("node", "leaves", "saved"))
        below = sums.where("level = 0").select("node", "leaves", "saved")

    union = lambda frames: frames[0] if len(frames) == 1 else frames[0].unionByName(union(frames[1:]))
    nodes = union([b.select("node", "parent", "depth", "conv_id", "n_convs", "longest") for b in blocks])
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    goes_on = (F.col("longest") > F.col("depth")).cast("long")
    branching = (
        nodes.join(union(subtrees), "node").join(children, "node", "left").join(_end_hashes(union(ends)), "node", "left")
        .join(parents, "parent", "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs",
                F.when(F.col("n_convs") == 1, goes_on).otherwise(F.coalesce("children", F.lit(0))).alias("n_children"),
                F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
                F.coalesce("ends_sha256", nothing).alias("ends_sha256"))
    )
    last = F.col("depth") == F.col("length")
    one = F.lit(1).cast("long")
    return branching.unionByName(union(lines).select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), one.alias("n_convs"), (~last).cast("long").alias("n_children"),
        one.alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
        F.when(last, F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(nothing).alias("ends_sha256")))
