"""One digest for a whole dataset, and a short proof for each of its rows.

Rows are the leaves of one tree per key, whose roots are the leaves of a
last tree. A change to any row changes the root, and the siblings on a row's
way up prove that the row belongs to it without reading any other row.

Builders take aligned blocks of leaves, each block a complete subtree, and
append its nodes to a log in the order in which they are completed: children
first, then their parent. A node's place in its block's log follows from the
sizes of the subtrees before it, so proofs look siblings up by number. The
tops of the blocks are the leaves of the next turn of builders. However
large a tree is, a task holds one block at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workforce.llm.common import column, stored

FAN_OUT = 8
BLOCK_HEIGHT = 4
BLOCK = FAN_OUT ** BLOCK_HEIGHT
HEX = 64  # characters of a digest
STEPS = "array<struct<before: string, after: string>>"
ARROW_STEPS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def row_digest(*values: Column) -> Column:
    """SHA-256 over values with their lengths in bytes, so none can run into the next; null has a mark of its own."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(proof: Column) -> Column:
    """All siblings of a proof in one text, from the leaf up, left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree_height(leaves: int) -> int:
    """Levels above ``leaves`` nodes until one remains."""
    height = 0
    while FAN_OUT ** height < leaves:
        height += 1
    return height


def subtree_size(leaves: int, height: int) -> int:
    return sum(-(-leaves // FAN_OUT ** k) for k in range(height + 1))


def log_position(level: int, index: int, leaves: int, height: int) -> int:
    """Where the log of a subtree has the node ``index`` of a level: after all full subtrees to its left and its own."""
    left = sum(index // FAN_OUT ** (k - level) % FAN_OUT * subtree_size(FAN_OUT ** k, k) for k in range(level, height))
    return left + subtree_size(min(FAN_OUT ** level, leaves - index * FAN_OUT ** level), level) - 1


def append_log(leaves: list[str], height: int) -> list[str]:
    """All nodes of a subtree in the order of their completion; the last is its top."""
    log: list[str] = []
    runs: list[list[str]] = [[] for _ in range(height + 1)]

    def put(node: str, level: int) -> None:
        log.append(node)
        runs[level].append(node)
        if level < height and len(runs[level]) == FAN_OUT:
            close(level)

    def close(level: int) -> None:
        parent = _digest("".join(runs[level]))
        runs[level].clear()
        put(parent, level + 1)

    for leaf in leaves:
        put(leaf, 0)
    for level in range(height):
        if runs[level]:
            close(level)
    return log


def block_proofs(log: str, leaves: int, height: int) -> list[list[dict[str, str]]]:
    """For each leaf of a block, its siblings up to the block's top."""
    proofs: list[list[dict[str, str]]] = [[] for _ in range(leaves)]
    for level in range(height):
        nodes = [log[HEX * p:HEX * (p + 1)] for p in (
            log_position(level, i, leaves, height) for i in range(-(-leaves // FAN_OUT ** level)))]
        steps = []
        for i in range(len(nodes)):
            first = i - i % FAN_OUT
            steps.append({"before": "".join(nodes[first:i]), "after": "".join(nodes[i + 1:first + FAN_OUT])})
        for leaf, proof in enumerate(proofs):
            proof.append(steps[leaf // FAN_OUT ** level])
    return proofs


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``number`` in their ``tree``, from 0, and the tree's ``total``.

    Ranges of (tree, order) are dealt to tasks, so a tree that holds most rows is
    spread over many; only the counts of each range are summed over a tree.
    """
    ranged = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("at", F.monotonically_increasing_id())
                    .withColumn("slice", F.spark_partition_id()), "ordered-leaves")
    slices = ranged.groupBy("tree", "slice").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    by_slice = Window.partitionBy("tree").orderBy("slice")
    slices = slices.select("tree", "slice", (F.sum("rows").over(by_slice) - F.col("rows") - F.col("first")).alias("shift"),
                           F.sum("rows").over(Window.partitionBy("tree")).alias("total"))
    return (ranged.join(slices, ["tree", "slice"]).withColumn("number", F.col("at") + F.col("shift"))
            .drop("at", "slice", "shift"))


def _height(total: int) -> int:
    return min(BLOCK_HEIGHT, tree_height(total))


def _built(block: pa.Table) -> pa.Table:
    block = block.sort_by("number")
    number, total = block["number"][0].as_py(), block["total"][0].as_py()
    log = append_log(block["leaf"].to_pylist(), _height(total))
    return pa.table({"tree": block["tree"][:1], "number": [number // BLOCK], "total": [total],
                     "leaves": [len(block)], "log": ["".join(log)]})


def build(nodes: DataFrame) -> list[DataFrame]:
    """The logs of all trees, one table for each turn of builders; the last has one row per tree.

    ``nodes`` has ``tree``, ``number``, ``total`` and ``leaf``. In a log,
    ``number`` is that of the block, ``total`` still counts its tree's leaves.
    """
    turns = []
    while True:
        block = F.floor(F.col("number") / BLOCK).alias("block")
        log = stored(nodes.select("tree", "number", "total", "leaf").groupBy("tree", block).applyInArrow(
            _built, "tree string, number long, total long, leaves long, log string"), "tree-log")
        turns.append(log)
        if log.where(F.col("total") > BLOCK).isEmpty():
            return turns
        nodes = log.select("tree", "number", F.ceil(F.col("total") / BLOCK).alias("total"), top(log).alias("leaf"))


def top(log: DataFrame) -> Column:
    return F.substring(log["log"], -HEX, HEX)


def _opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tree, number, total, leaves, log, above in zip(*(c.to_pylist() for c in batch.columns)):
            proofs = block_proofs(log, leaves, _height(total))
            yield pa.RecordBatch.from_arrays(
                [pa.array([tree] * leaves), pa.array(range(number * BLOCK, number * BLOCK + leaves), pa.int64()),
                 pa.array([p + above for p in proofs], ARROW_STEPS)], ["tree", "number", "proof"])


def node_proofs(turns: list[DataFrame], above: DataFrame) -> DataFrame:
    """``tree``, ``number`` and ``proof`` of each leaf below ``turns``; ``above`` has those of the tops."""
    for log in reversed(turns):
        above = log.join(above, ["tree", "number"]).select(
            "tree", "number", "total", "leaves", "log", "proof").mapInArrow(
            _opened, f"tree string, number long, proof {STEPS}")
    return above


def proofs(rows: DataFrame, leaf: Column, tree: Column, order: list[Column], keep: list[Column]) -> DataFrame:
    """Each row's ``leaf``, the ``subroot`` of its tree, the ``root`` of all and the ``proof`` that links them.

    Leaves ascend by ``order``, null first, and rows equal in it by their
    digests; trees ascend by their key, null first. Every ``FAN_OUT`` nodes in
    a row have one parent, the last ones also if they are fewer. A tree of one
    row has that row's digest as its root. ``proof`` has a step per level: the
    siblings before and after the node. ``keep`` are columns to carry along.
    Repeated rows are leaves each. An empty table gives an empty result.
    """
    kept = F.struct(*keep).alias("kept")
    key = F.coalesce(F.concat(F.lit("="), tree.cast("string")), F.lit("")).alias("tree")
    names = [f"order{i}" for i in range(len(order))]
    nodes = numbered(rows.select(key, *[o.alias(n) for o, n in zip(order, names)], leaf.alias("leaf"), kept),
                     [*names, "leaf"]).drop(*names)
    turns = build(nodes)
    subroots = turns[-1].select(F.lit("").alias("tree"), F.col("tree").alias("of"), top(turns[-1]).alias("leaf"))
    subroots = stored(numbered(subroots, ["of"]), "subroots")
    last = build(subroots)
    root = last[-1].select("tree", top(last[-1]).alias("root"))
    no_steps = F.array().cast(STEPS).alias("proof")
    tops = node_proofs(last, last[-1].select("tree", "number", no_steps)).join(subroots, ["tree", "number"])
    tops = stored(tops.join(root, "tree").select(F.col("of").alias("tree"), F.lit(0).cast("long").alias("number"), "proof",
                                                 F.col("leaf").alias("subroot"), "root"), "subroot-proofs")
    blocks = turns[0].join(node_proofs(turns[1:], tops.select("tree", "number", "proof")), ["tree", "number"]).join(
        tops.select("tree", "subroot", "root"), "tree")
    blocks = blocks.withColumnRenamed("number", "block")
    nodes = nodes.select("tree", F.floor(F.col("number") / BLOCK).alias("block"), "number", "leaf", "kept")

    def proved(leaves: pa.Table, block: pa.Table) -> pa.Table:
        found = block.to_pylist()[0]
        steps = block_proofs(found["log"], found["leaves"], _height(found["total"]))
        leaves = leaves.sort_by("number")
        return pa.table({"kept": leaves["kept"], "leaf": leaves["leaf"],
                         "subroot": [found["subroot"]] * len(leaves), "root": [found["root"]] * len(leaves),
                         "proof": pa.array([s + found["proof"] for s in steps], ARROW_STEPS)})

    schema = nodes.select("kept", "leaf", F.col("leaf").alias("subroot"), F.col("leaf").alias("root"), no_steps).schema
    return (nodes.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(proved, schema)
            .select("kept.*", "leaf", "subroot", "root", "proof"))


def verify_documents(docs: DataFrame, received: Column) -> DataFrame:
    """Whether each document still has the text that the manifest of ``docs`` was built on.

    The manifest has a tree per ``lang``, with leaves in the order of
    ``doc_id``. ``received`` is the text of each row as it has arrived: its
    digest is folded with the siblings recorded for the row. Columns:
    ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` of the
    siblings, ``folded_root`` and ``verified``. Nulls are values of their
    own. Repeated rows are proved each. An empty table gives an empty result.
    """
    before = [column(c) for c in ("doc_id", "source", "lang", "n_chars")]
    found = proofs(docs, row_digest(*before, column("text")), column("lang"), [column("doc_id")],
                   [column("doc_id").alias("doc_id"), row_digest(*before, received).alias("received")])
    found = found.withColumn("folded_root", folded(F.col("received"), F.col("proof")))
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings(F.col("proof")), 256).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
