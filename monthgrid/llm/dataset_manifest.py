"""A Merkle tree over a dataset: one digest for all rows, and a proof for each.

Leaves are sorted within their run (a language, say) and cut into aligned blocks, and
each block is hashed up to one node.  Then blocks exchange nodes as in a
butterfly: in each round a block asks one block of every neighbouring subtree for its
node, and hashes their common parent itself.  All blocks of a subtree so know the
same node, and each holds what the proofs of its own leaves need; nothing has to be
sent back down from the root.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from monthgrid.llm.corpus import settled

#: For each level, the place of the own node among its parent's children, and the others' digests.
PATH_TYPE = T.ArrayType(T.StructType([T.StructField("at", T.IntegerType()), T.StructField("others", T.ArrayType(T.StringType()))]))


def digest(*values: Column) -> Column:
    """SHA-256 of the values, each with its length in bytes before it; a null is a dash."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def prove(leaves: DataFrame, fanout: int = 2, levels: int = 12) -> DataFrame:
    """Digest, root and proof for each leaf, and the root that a claimed leaf leads to.

    ``leaves`` has ``run`` (string), ``key`` (long), ``leaf`` (a digest) and ``claim``,
    the digest of the row as it is found now.  Leaves of a run ascend by key; every
    ``fanout`` consecutive nodes (the last ones may be fewer, even one) have the
    SHA-256 of their digests as parent, up to one node, the ``subroot``.  The
    subroots, ordered by run (null first, then by bytes), lead to ``root`` likewise.

    Returns ``key``, ``leaf``, ``subroot``, ``root``, ``proof``, ``folded`` for each
    leaf: ``proof`` lists the digests of the siblings, level by level from leaf to root;
    ``folded`` is the root computed from the claim and the siblings, which equals
    ``root`` only if the claim is the leaf.  Null keys come first, and leaves with equal keys
    are ordered by their digests.  ``fanout ** levels`` leaves are hashed in one task at a time.
    """
    run = F.coalesce(F.concat(F.lit("="), F.col("run")), F.lit(""))  # sorts null first
    blocks, above = _climb(leaves.select(run.alias("run"), F.col("key").cast("long").alias("key"), "leaf", "claim"), fanout, levels)
    subroots = above.where("block = 0").select(F.lit("").alias("run"), F.col("run").alias("key"), F.col("node").alias("leaf"), F.lit(None).cast("string").alias("claim"))
    runs = _paths(*_climb(subroots, fanout, levels), fanout, levels)
    runs = settled(runs.select(F.col("key").alias("run"), F.col("node").alias("root"), F.col("path").alias("upper")), "runs")
    above = above.withColumnRenamed("node", "subroot").join(runs, "run")
    found = _paths(blocks, above.withColumn("path", F.concat("path", "upper")).drop("upper"), fanout, levels)

    def parent(node: Column, step: Column) -> Column:
        others = step["others"]
        children = F.concat(F.slice(others, F.lit(1), step["at"]), F.array(node), F.slice(others, step["at"] + 1, F.size(others)))
        return F.sha2(F.array_join(children, ""), 256)

    proof = F.flatten(F.transform("path", lambda step: step["others"]))
    return found.select("key", "leaf", "subroot", "root", proof.alias("proof"), F.aggregate("path", F.col("claim"), parent).alias("folded"))


def _climb(leaves: DataFrame, fanout: int, levels: int) -> tuple[DataFrame, DataFrame]:
    """The blocks of leaves, and for each block the path from its node to its run's root.

    Blocks have ``run``, ``block``, ``blocks`` (of the run) and ``members``; paths ``run``,
    ``block``, ``path`` and ``node``, the root.
    """
    # A row's number decides between equal rows, so that any number of them can be split.
    rows = settled(leaves.withColumn("row", F.monotonically_increasing_id()), "leaves")
    order = ["run", "key", "leaf", "row"]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("row")
    placed = settled(ordered.withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}), "sorted")
    parts = placed.groupBy("run", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("run")
    before = F.coalesce(F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = parts.select("run", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("total"))
    place = F.col("row") + F.col("shift")
    size = fanout**levels
    numbered = placed.join(starts, ["run", "part"]).select("run", F.floor(place / size).alias("block"), F.ceil(F.col("total") / size).alias("blocks"), F.struct(place.alias("place"), "key", "leaf", "claim").alias("member"))
    members = numbered.groupBy("run", "block", "blocks").agg(F.sort_array(F.collect_list("member")).alias("members"))  # ``size`` at most
    blocks = settled(members, "blocks")

    nodes = blocks.select("run", "block", "blocks", F.transform("members", lambda m: m["leaf"]).alias("leaves"))
    state = nodes.mapInArrow(partial(_nodes, fanout, levels), "run string, block long, blocks long, node string").withColumn("path", F.array().cast(PATH_TYPE))
    state, width = settled(state, "nodes"), 1
    most = state.agg(F.max("blocks")).first()[0] or 0
    while width < most:
        state = settled(_exchanged(state, fanout, width), "nodes")
        width *= fanout
    return blocks, state.drop("blocks")


def _exchanged(state: DataFrame, fanout: int, width: int) -> DataFrame:
    """One round: every block gets the nodes beside its own, of ``width`` blocks each, and hashes the parent.

    Which block of a neighbouring subtree is asked depends on the asking one, so that
    the questions spread over all of them.
    """
    own = F.floor(F.col("block") / width)
    first = own - own % fanout
    last = F.least(first + fanout, F.ceil(F.col("blocks") / width)) - 1
    others = F.filter(F.sequence(first, last), lambda n: n != own)
    asked = F.transform(others, lambda n: F.struct(n.alias("at"), (n * width + F.col("block") % width % F.least(F.lit(width), F.col("blocks") - n * width)).alias("block")))
    questions = state.select("run", F.col("block").alias("asking"), F.explode(asked).alias("asked")).select("run", "asking", "asked.*")
    answers = questions.join(state.select("run", "block", "node"), ["run", "block"]).groupBy("run", F.col("asking").alias("block"))
    answers = answers.agg(F.sort_array(F.collect_list(F.struct("at", "node"))).alias("others"))  # fewer than ``fanout``
    joined = state.join(answers, ["run", "block"], "left").withColumn("others", F.coalesce("others", F.array().cast("array<struct<at long, node string>>")))
    children = F.array_sort(F.array_append("others", F.struct(own.alias("at"), F.col("node").alias("node"))))
    parent = F.sha2(F.array_join(F.transform(children, lambda c: c["node"]), ""), 256)
    step = F.struct((own - first).cast("int").alias("at"), F.transform("others", lambda c: c["node"]).alias("others"))
    climbs = F.col("blocks") > width
    return joined.select("run", "block", "blocks", F.when(climbs, parent).otherwise(F.col("node")).alias("node"), F.when(climbs, F.array_append("path", step)).otherwise(F.col("path")).alias("path"))


def _hash(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def _tree(leaves: list[str], height: int | None, fanout: int) -> list[list[str]]:
    """The nodes of each level, leaves first; up to one node if no ``height`` is given."""
    found = [leaves]
    while len(found) <= height if height is not None else len(found[-1]) > 1:
        found.append([_hash(found[-1][n : n + fanout]) for n in range(0, len(found[-1]), fanout)])
    return found


def _nodes(fanout: int, levels: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's node; a run of one block ends at its root, which may be lower."""
    for batch in batches:
        blocks = batch.column("blocks").to_pylist()
        nodes = [_tree(leaves.as_py(), levels if n > 1 else None, fanout)[-1][0] for leaves, n in zip(batch.column("leaves"), blocks, strict=True)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(nodes, pa.string())], ["run", "block", "blocks", "node"])


def _paths(blocks: DataFrame, above: DataFrame, fanout: int, levels: int) -> DataFrame:
    """``key``, ``leaf`` and ``claim`` of the members of all blocks with their ``path`` to the root, and what else ``above`` has."""
    joined = blocks.join(above, ["run", "block"]).drop("run", "block")  # before there is a path for each member
    member = blocks.schema["members"].dataType.elementType
    rest = [field for field in above.schema if field.name not in ("run", "block", "path")]
    schema = T.StructType([*(member[name] for name in ("key", "leaf", "claim")), T.StructField("path", PATH_TYPE), *rest])
    return joined.mapInArrow(partial(_within, fanout, levels, to_arrow_schema(schema)), schema)


def _within(fanout: int, levels: int, schema: pa.Schema, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The members of each block with their paths up to its node and on to the root."""
    for batch in batches:
        for n in range(batch.num_rows):
            block = {name: batch.column(name)[n] for name in batch.schema.names}
            rows, upper = block["members"].values, block["path"].as_py()
            tree = _tree(rows.field("leaf").to_pylist(), levels if block["blocks"].as_py() > 1 else None, fanout)
            steps = []  # for each level, those of its nodes
            for nodes in tree[:-1]:
                runs = [nodes[a - a % fanout : a - a % fanout + fanout] for a in range(len(nodes))]
                steps.append([{"at": a % fanout, "others": own[: a % fanout] + own[a % fanout + 1 :]} for a, own in enumerate(runs)])
            paths = [[own[a // fanout**level] for level, own in enumerate(steps)] + upper for a in range(len(rows))]
            members = [*(rows.field(name) for name in ("key", "leaf", "claim")), pa.array(paths, schema.field("path").type)]
            same = [pa.array([block[name].as_py()] * len(rows), schema.field(name).type) for name in schema.names[4:]]
            yield pa.RecordBatch.from_arrays([*members, *same], schema=schema)
