"""A trie of conversation prefixes, and totals of every subtree in it.

Conversations that begin with the same turns share the nodes of those turns.
A node is known by its smallest conversation and its depth; a conversation's
running hash over its turns says which prefixes are the same.

Subtree totals are rolled up by centroid decomposition, so that neither a very
deep trie nor one with a very wide node needs a step per level or one task for
all. In every component of the forest that is too large for a task, the deepest
node that still has half of the component's weight below it is its centroid.
The centroid and the components under it are cut off, their summed values are
added to the nodes on the path from the centroid up to the component's top, and
the remaining parts are split in the same way. Sizes at least halve each time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayline.llm.places import place_rows

# Nodes of a component that one task rolls up.
TASK_NODES = 4096
# Turns of one conversation that are hashed in one window.
BLOCK_TURNS = 4096
# Running hashes are sums modulo this; sums over a block stay below 2 ** 63.
_MODULUS = 1 << 50
NO_ENDS = hashlib.sha256(b"").hexdigest()
_NODE = ["conv_id", "depth"]
_PREFIX = ["depth", "hash_a", "hash_b"]


def _store(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def prefixes(turns: DataFrame, work: str, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation and depth, from 0: length of the conversation, hashes of the prefix and of its parent."""
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    said = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", text("role").alias("role"), text("text").alias("text")
    )
    said = said.withColumns(
        {
            "said": F.sha2(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text"), 256),
            "bytes": F.octet_length("text").cast("long"),
        }
    )
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    placed = place_rows(said, order, f"{work}/turns", ["conv_id", "said", "bytes"])

    counted = placed.select("conv_id", "place", F.lit(1).alias("n"))
    if conversations is not None:
        silent = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"))
        counted = counted.unionByName(silent.withColumn("n", F.lit(0)), allowMissingColumns=True)
    lengths = _store(
        counted.groupBy("conv_id").agg(F.min("place").alias("first"), F.sum("n").alias("length")), f"{work}/lengths"
    )

    numbered = placed.join(lengths, "conv_id").withColumn("depth", F.col("place") - F.col("first") + 1)
    own = numbered.select(
        "conv_id", "depth", "length", "bytes", F.floor((F.col("depth") - 1) / BLOCK_TURNS).alias("block"),
        F.pmod(F.xxhash64("depth", "said"), F.lit(_MODULUS)).alias("own_a"),
        F.pmod(F.xxhash64("said", "depth"), F.lit(_MODULUS)).alias("own_b"),
    )
    window = Window.partitionBy("conv_id", "block").orderBy("depth")
    summed = _store(
        own.withColumns({"sum_a": F.sum("own_a").over(window), "sum_b": F.sum("own_b").over(window)}), f"{work}/summed"
    )
    # What earlier blocks of a long conversation add: one row per block.
    earlier = Window.partitionBy("conv_id").orderBy("block")
    before = lambda name: F.pmod(F.sum(F.col(name).cast("decimal(38,0)")).over(earlier), F.lit(_MODULUS)).cast("long")
    carried = summed.where((F.col("depth") % BLOCK_TURNS == 0) & (F.col("depth") < F.col("length"))).select(
        "conv_id", (F.col("block") + 1).alias("block"), before("sum_a").alias("before_a"), before("sum_b").alias("before_b")
    )
    hashed = summed.join(_store(carried, f"{work}/carried"), ["conv_id", "block"], "left")
    for part in "ab":
        hashed = hashed.withColumn(
            f"hash_{part}", F.pmod(F.col(f"sum_{part}") + F.coalesce(f"before_{part}", F.lit(0)), F.lit(_MODULUS))
        ).withColumn(f"parent_{part}", F.pmod(F.col(f"hash_{part}") - F.col(f"own_{part}"), F.lit(_MODULUS)))
    zero = F.lit(0).cast("long")
    roots = lengths.select(
        "conv_id", zero.alias("depth"), "length", zero.alias("bytes"), zero.alias("hash_a"), zero.alias("hash_b")
    )
    columns = ["conv_id", *_PREFIX, "length", "bytes", "parent_a", "parent_b"]
    return _store(hashed.select(columns).unionByName(roots, allowMissingColumns=True), f"{work}/prefixes")


def _nodes(found: DataFrame, work: str) -> DataFrame:
    """One row per distinct prefix: its smallest conversation, members, parent and children."""
    groups = _store(
        found.groupBy(*_PREFIX, "parent_a", "parent_b").agg(
            F.min("conv_id").alias("conv_id"),
            F.count(F.lit(1)).alias("n_convs"),
            F.max("bytes").alias("bytes"),
            F.sum(F.col("length") - F.col("depth") + 1).alias("weight"),
        ),
        f"{work}/groups",
    )
    upper = {"depth": F.col("depth") - 1, "hash_a": F.col("parent_a"), "hash_b": F.col("parent_b")}
    children = groups.where("depth > 0").groupBy(*[c.alias(n) for n, c in upper.items()]).agg(F.count(F.lit(1)).alias("n_children"))
    parents = groups.select((F.col("depth") + 1).alias("depth"), F.col("hash_a").alias("parent_a"), F.col("hash_b").alias("parent_b"),
                            F.col("conv_id").alias("parent_conv_id"))
    nodes = groups.join(parents, ["depth", "parent_a", "parent_b"], "left").join(children, _PREFIX, "left")
    return _store(
        nodes.withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))).drop("parent_a", "parent_b"), f"{work}/nodes"
    )


def _accumulate(depth: np.ndarray, node: np.ndarray, parent: np.ndarray, top: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum ``values`` (one row per quantity) over the subtree of every node; tops have no parent among the nodes."""
    order = np.lexsort((node, depth))
    depth, node, parent, top, total = depth[order], node[order], parent[order], top[order], values[:, order]
    begins = np.append(np.nonzero(np.diff(depth, prepend=-1))[0], len(depth))
    for upper, begin, end in reversed(list(zip(begins, begins[1:], begins[2:]))):
        rows = begin + np.nonzero(~top[begin:end])[0]
        above = upper + np.searchsorted(node[upper:begin], parent[rows])
        np.add.at(total, (slice(None), above), total[:, rows])
    back = np.empty_like(total)
    back[:, order] = total
    return back


def _roll_up(forest: DataFrame, quantities: list[str], task_nodes: int) -> DataFrame:
    """Add the totals within each component to what its nodes have; whole components, some at a time, in tasks."""
    names = [*_NODE, *quantities]

    def roll(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def totals(rows: np.ndarray) -> pa.RecordBatch:
            node, depth, parent, top, top_depth = rows[:5]
            own, extra = rows[5 : 5 + len(quantities)], rows[5 + len(quantities) :]
            found = _accumulate(depth, node, parent, (node == top) & (depth == top_depth), own) + extra
            return pa.record_batch([pa.array(c) for c in (node, depth, *found)], names=names)

        for batch in batches:
            held.append(np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]))
            if sum(part.shape[1] for part in held) >= 4 * task_nodes:
                rows = np.concatenate(held, axis=1)
                # The last component may go on in the next batch.
                other = np.nonzero((rows[3:5] != rows[3:5, -1:]).any(axis=0))[0]
                upto = other[-1] + 1 if len(other) else 0
                held = [rows[:, upto:]]
                if upto:
                    yield totals(rows[:, :upto])
        if held:
            yield totals(np.concatenate(held, axis=1))

    columns = ["conv_id", "depth", F.coalesce("parent_conv_id", F.lit(-1)).alias("parent"), "top", "top_depth", *quantities]
    rows = forest.select(*columns, *[f"more_{q}" for q in quantities]).repartition("top", "top_depth").sortWithinPartitions("top", "top_depth")
    return rows.mapInArrow(roll, ", ".join(f"{n} bigint" for n in names))


def subtree_totals(nodes: DataFrame, found: DataFrame, quantities: list[str], work: str, task_nodes: int = TASK_NODES) -> DataFrame:
    """Sum bigint columns of ``nodes`` over the subtree of every node; returns conv_id, depth and the sums.

    ``nodes`` has conv_id, depth, parent_conv_id and weight, the sum over the
    subtree of a positive number per node; ``found`` is what :func:`prefixes`
    returned. Both must be stored tables.
    """
    root = nodes.where("depth = 0").select("conv_id").first()
    top = {"top": F.lit(root and root[0]).cast("long"), "top_depth": F.lit(0).cast("long")}
    more = {f"more_{q}": F.lit(0).cast("long") for q in quantities}
    forest = nodes.select(*_NODE, "parent_conv_id", "weight", *quantities).withColumns(top | more)
    done, ancestors, step = [], None, 0
    component = ["top", "top_depth"]
    while True:
        sizes = _store(
            forest.groupBy(component).agg(F.count(F.lit(1)).alias("n"), F.max("weight").alias("total")), f"{work}/split{step}/sizes"
        )
        large = sizes.where(F.col("n") > task_nodes)
        done.append(_roll_up(forest.join(large, component, "left_anti"), quantities, task_nodes))
        if large.isEmpty():
            break
        if ancestors is None:
            # Every conversation's node at every depth.
            member = found.select(F.col("conv_id").alias("member"), *_PREFIX)
            ancestors = _store(
                member.join(nodes.select(*_PREFIX, "conv_id", "parent_conv_id"), _PREFIX).select(
                    "member", F.col("depth").alias("at"), F.col("conv_id").alias("node"), F.col("parent_conv_id").alias("node_parent")
                ),
                f"{work}/ancestors",
            )
        split = forest.join(large, component)
        heavy = split.where(2 * F.col("weight") >= F.col("total"))
        centroids = _store(
            heavy.groupBy(component).agg(F.max(F.struct("depth", "conv_id", "weight")).alias("c")).select(
                *component, F.col("c.depth").alias("c_depth"), F.col("c.conv_id").alias("c_conv_id"), F.col("c.weight").alias("c_weight")
            ),
            f"{work}/split{step}/centroids",
        )
        # Below the centroid, nodes belong to the component of its child that they lie under.
        child = ancestors.withColumnRenamed("member", "conv_id").withColumn("c_depth", F.col("at") - 1)
        under = (F.col("depth") > F.col("c_depth")) & F.coalesce(F.col("node_parent") == F.col("c_conv_id"), F.lit(False))
        is_centroid = (F.col("depth") == F.col("c_depth")) & (F.col("conv_id") == F.col("c_conv_id"))
        cut = _store(
            split.drop("n", "total").join(centroids, component).join(child, ["conv_id", "c_depth"], "left").withColumns(
                {"under": under, "is_centroid": is_centroid}
            ),
            f"{work}/split{step}/cut",
        )
        totals = cut.where("under OR is_centroid").groupBy(component).agg(*[F.sum(q).alias(f"add_{q}") for q in quantities])
        paths = (
            centroids.join(totals, component)
            .join(ancestors, (F.col("member") == F.col("c_conv_id")) & F.col("at").between(F.col("top_depth"), F.col("c_depth")))
            .select(F.col("node").alias("conv_id"), F.col("at").alias("depth"), F.col("c_weight").alias("add_weight"), *[f"add_{q}" for q in quantities])
        )
        add = lambda name: F.coalesce(f"add_{name}", F.lit(0))
        forest = _store(
            cut.join(paths, _NODE, "left").select(
                *_NODE, "parent_conv_id", "is_centroid", *quantities,
                F.when(F.col("under"), F.col("node")).otherwise(F.col("top")).alias("top"),
                F.when(F.col("under"), F.col("at")).otherwise(F.col("top_depth")).alias("top_depth"),
                (F.col("weight") - add("weight")).alias("weight"), *[(F.col(f"more_{q}") + add(q)).alias(f"more_{q}") for q in quantities],
            ),
            f"{work}/split{step}/forest",
        )
        done.append(forest.where("is_centroid").select(*_NODE, *[F.col(f"more_{q}").alias(q) for q in quantities]))
        forest, step = forest.where("NOT is_centroid"), step + 1
    return reduce(DataFrame.unionByName, done)


def _end_digests(found: DataFrame) -> DataFrame:
    """Per prefix that is a whole conversation: SHA-256 of those conversations' ids, ascending and comma-joined.

    The ids are hashed as they stream by; none are collected.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in _PREFIX])
            ids = batch.column("conv_id").to_numpy()
            begins = np.nonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))[0] if len(ids) else []
            complete = []
            for begin, end in zip(begins, [*begins[1:], len(ids)]):
                key, text = tuple(keys[:, begin].tolist()), ",".join(map(str, ids[begin:end].tolist()))
                if key == last:
                    digest.update(f",{text}".encode())
                    continue
                if last is not None:
                    complete.append((*last, digest.hexdigest()))
                last, digest = key, hashlib.sha256(text.encode())
            if complete:
                yield pa.record_batch([pa.array(c) for c in zip(*complete)], names=[*_PREFIX, "ends_sha256"])
        if last is not None:
            yield pa.record_batch([pa.array([v]) for v in (*last, digest.hexdigest())], names=[*_PREFIX, "ends_sha256"])

    ends = found.where("depth = length").select("conv_id", *_PREFIX)
    schema = ", ".join(f"{c} bigint" for c in _PREFIX) + ", ends_sha256 string"
    return ends.repartition(*_PREFIX).sortWithinPartitions(*_PREFIX, "conv_id").mapInArrow(digests, schema)


def conversation_trie(turns: DataFrame, work: str, conversations: DataFrame | None = None, task_nodes: int = TASK_NODES) -> DataFrame:
    """One row per distinct beginning of conversations, the empty one included.

    ``turns`` has conv_id, turn, role and text; turns are in the order of turn
    (null first), then role and text, so repeated turns stay in. Null roles and
    texts count as empty, rows without a conv_id are left out. ``conversations``
    (conv_id) may name further conversations, which have no turns. Without any
    conversation there are no rows.

    Returns conv_id (the smallest that begins so), depth (number of turns),
    parent_conv_id, n_convs, n_children, n_leaves (childless nodes in the
    subtree), saved_tokens (bytes of text in the subtree that conversations
    share and need not be read again) and ends_sha256, over the ids of the
    conversations that end here. Intermediate tables go to ``work``, a new
    shared folder.
    """
    found = prefixes(turns, work, conversations)
    nodes = _nodes(found, work)
    own = {
        "n_leaves": F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long"),
        "saved_tokens": (F.col("n_convs") - 1) * F.col("bytes"),
    }
    totals = subtree_totals(nodes.withColumns(own), found, list(own), work, task_nodes)
    return (
        nodes.join(totals, _NODE)
        .join(_end_digests(found), _PREFIX, "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
        )
    )
