"""Prefix trie of conversations: what training on shared openings once would save.

A node is a distinct sequence of first turns, and its members are the conversations
that begin with it.  Members and openings come from hashes of the turns, so texts are
read once and never grouped.

Leaves and saved tokens are totals over everything below a node.  They are rolled up
by centroid decomposition of the parent edges: a component is split at the node whose
removal leaves no part above half of it, the parts are added up first, and the
centroid's total is then added along the path to the component's top.  However deep or
broad a trie is, that takes a logarithmic number of splits.  A trie too large for a task
is first cut where the turns below a node cross a multiple of a block size, the root of
the number of all turns; then the blocks and the tree of blocks each fit in a task.

A conversation may hold most of the table's turns, and a node most of its
conversations: turns are numbered and hashed in chunks, and keys with many rows are
joined where the rows are.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.llm.keyed_joins import join_per_key
from cinerank.llm.storage import stored
from cinerank.sources.tables import read_table

CHUNK_TURNS = 1 << 14
BLOCK_TURNS = 1 << 12
GROUP, OPENINGS = 20, 4
WORD = r"[^\x20\x09-\x0D]+"

TRIE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, node_a long, node_b long, "
        "n_leaves long, saved_tokens long")


def number_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, place, turn_a, turn_b, n_words``: every turn's place from 1, its hashes and its words.

    Turns are ordered by ``turn`` (null first), ties by role and text; null roles and
    texts are empty.  Repeated rows are turns of their own, and rows without a
    ``conv_id`` belong to no conversation.
    """
    rows = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 32)).sortWithinPartitions(
        "conv_id", "turn", "role", "text")
    turns = stored(ordered.select(
        "conv_id", F.monotonically_increasing_id().alias("row"), F.xxhash64("role", "text").alias("turn_a"),
        F.xxhash64(F.lit(1), "text", "role").alias("turn_b"),
        F.regexp_count("text", F.lit(WORD)).cast("long").alias("n_words")), "turns")
    turns = turns.withColumn("part", F.shiftright("row", 33))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # only the first conversation of a part can go on from earlier parts, so this has one row a part at most
    carried = turns.groupBy("conv_id", "part").agg(F.count("*").alias("n")).select(
        "conv_id", "part", F.sum("n").over(earlier).alias("n_earlier")).where("n_earlier is not null")
    here = F.row_number().over(Window.partitionBy("conv_id", "part").orderBy("row"))
    return turns.withColumn("here", here).join(F.broadcast(carried), ["conv_id", "part"], "left").select(
        "conv_id", (F.col("here") + F.coalesce("n_earlier", F.lit(0))).alias("place"), "turn_a", "turn_b", "n_words")


def whole_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Turns with their conversation's ``n_turns``, and all ``conv_id, n_turns``."""
    convs = turns.groupBy("conv_id").agg(F.count("*").alias("n_turns")).withColumn("n_with_key", F.col("n_turns"))
    return join_per_key(turns, convs, ["conv_id"], turns.count()), convs.drop("n_with_key")


def with_shared_openings(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """As :func:`whole_conversations`, after giving conversations of a group a common opening.

    Conversation c takes its first h turns (h from 0 to 3, by a hash of c) from the first
    conversation of its group of 20 ids, as many as there are, and goes on with its own
    turns after its first h.  It can end up without turns.
    """
    h = F.crc32(F.col("conv_id").cast("string").cast("binary")) % OPENINGS
    first = turns.where((F.pmod("conv_id", F.lit(GROUP)) == 0) & (F.col("place") < OPENINGS))
    openings = first.groupBy(F.col("conv_id").alias("first_id")).agg(
        F.collect_list(F.struct("place", "turn_a", "turn_b", "n_words")).alias("opening"))
    plan = turns.groupBy("conv_id").agg(F.count("*").alias("n_with_key")).withColumn("h", h).withColumn(
        "first_id", F.col("conv_id") - F.pmod("conv_id", F.lit(GROUP))).join(openings, "first_id", "left").withColumn(
        "n_opening", F.when(F.col("opening").isNull(), 0).otherwise(F.least(F.size("opening"), "h"))).withColumn(
        "n_turns", F.col("n_opening") + F.greatest(F.col("n_with_key") - F.col("h"), F.lit(0)))
    plan = stored(plan, "conversation-openings")
    taken = plan.select("conv_id", "n_turns", "h", F.explode("opening").alias("t")).where("t.place <= h")
    own = join_per_key(turns, plan.select("conv_id", "n_with_key", "h", "n_opening", "n_turns"), ["conv_id"], turns.count())
    columns = ["turn_a", "turn_b", "n_words"]
    rebuilt = taken.select("conv_id", F.col("t.place").cast("long").alias("place"), *[f"t.{c}" for c in columns], "n_turns")
    return rebuilt.unionByName(own.where("place > h").select(
        "conv_id", (F.col("place") - F.col("h") + F.col("n_opening")).alias("place"), *columns, "n_turns")
    ), plan.select("conv_id", "n_turns")


def running(turns: DataFrame, columns: list[str], combine, merge) -> DataFrame:
    """Replace ``columns`` by their aggregate from the conversation's first turn to each turn.

    ``combine`` is the aggregate and ``merge`` joins a result with that of earlier chunks.
    """
    chunked = turns.withColumn("chunk", F.floor((F.col("place") - 1) / CHUNK_TURNS))
    here = Window.partitionBy("conv_id", "chunk").orderBy("place")
    earlier = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    sums = chunked.groupBy("conv_id", "chunk").agg(*[combine(c).alias(c) for c in columns])
    carried = sums.select("conv_id", "chunk", *[combine(c).over(earlier).alias(f"earlier_{c}") for c in columns]).where("chunk > 0")
    local = chunked.withColumns({c: combine(c).over(here) for c in columns})
    return local.join(carried, ["conv_id", "chunk"], "left").withColumns(
        {c: merge(F.col(c), F.col(f"earlier_{c}")) for c in columns}).drop("chunk", *[f"earlier_{c}" for c in columns])


def subtree_totals(parents: list[int], values: list[tuple[int, int]]) -> list[list[int]]:
    """Totals over every node's subtree in a forest, by centroid decomposition.

    ``parents`` holds the index of each node's parent, which comes before it, or -1.
    """
    n = len(parents)
    children: list[list[int]] = [[] for _ in range(n)]
    size = [1] * n
    for node in range(n - 1, -1, -1):
        if parents[node] >= 0:
            children[parents[node]].append(node)
            size[parents[node]] += size[node]
    splits, waiting = [], [node for node in range(n) if parents[node] < 0]
    while waiting:
        top = waiting.pop()
        half, centre = size[top] / 2, top
        while heavy := [c for c in children[centre] if size[c] > half]:
            centre = heavy[0]
        below = [c for c in children[centre] if size[c]]
        splits.append((centre, top, below))
        waiting += below
        if centre != top:
            gone, size[centre], node = size[centre], 0, centre
            while node != top:
                node = parents[node]
                size[node] -= gone
            waiting.append(top)
    totals = [list(v) for v in values]
    for centre, top, below in reversed(splits):
        total = totals[centre]
        for c in below:
            total[0] += totals[c][0]
            total[1] += totals[c][1]
        node = centre
        while node != top:
            node = parents[node]
            totals[node][0] += total[0]
            totals[node][1] += total[1]
    return totals


def _whole_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables that hold all rows of the blocks (``top_a, top_b``) in them, from rows sorted by block."""
    waiting = []
    for batch in batches:
        a, b = batch.column("top_a").to_numpy(), batch.column("top_b").to_numpy()
        edges = np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1]))
        if len(edges):
            yield pa.Table.from_batches([*waiting, batch.slice(0, edges[-1] + 1)])
            waiting, batch = [], batch.slice(edges[-1] + 1)
        waiting.append(batch)
    if waiting:
        yield pa.Table.from_batches(waiting)


def _roll_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up ``n_leaves`` and ``saved_tokens`` below every node within its block."""
    for table in _whole_blocks(batches):
        column = lambda name: table.column(name).to_pylist()
        place = {node: i for i, node in enumerate(zip(column("node_a"), column("node_b")))}
        parents = [-1 if top else place[parent] for top, parent in
                   zip(column("is_top"), zip(column("parent_a"), column("parent_b")))]
        totals = subtree_totals(parents, list(zip(column("n_leaves"), column("saved_tokens"))))
        table = table.drop_columns(["n_leaves", "saved_tokens"])
        for k, name in enumerate(["n_leaves", "saved_tokens"]):
            table = table.append_column(name, pa.array([t[k] for t in totals], pa.int64()))
        yield from table.select([c.split()[0] for c in TRIE.split(", ")]).to_batches()


def _trie_nodes(turns: DataFrame, convs: DataFrame) -> DataFrame:
    """One row per node with its parent, members and children; the root's key is (0, 0)."""
    nodes = turns.groupBy("node_a", "node_b").agg(
        F.min("conv_id").alias("conv_id"), F.first("place").alias("depth"), F.count("*").alias("n_convs"),
        F.first("parent_a").alias("parent_a"), F.first("parent_b").alias("parent_b"), F.first("n_words").alias("n_words"),
        F.sum(F.col("n_turns") - F.col("place") + 1).alias("weight"))
    none = F.lit(None).cast("long")
    root = convs.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
                     F.sum(F.col("n_turns") + 1).alias("weight")).where("n_convs > 0").select(
        F.lit(0).cast("long").alias("node_a"), F.lit(0).cast("long").alias("node_b"), "conv_id",
        F.lit(0).cast("long").alias("depth"), "n_convs", none.alias("parent_a"), none.alias("parent_b"),
        F.lit(0).cast("long").alias("n_words"), "weight")
    nodes = stored(nodes.unionByName(root), "trie-nodes")
    below = nodes.where("depth > 0").groupBy(F.col("parent_a").alias("node_a"), F.col("parent_b").alias("node_b")).agg(
        F.count("*").alias("n_children"))
    nodes = stored(nodes.join(below, ["node_a", "node_b"], "left").withColumn(
        "n_children", F.coalesce("n_children", F.lit(0))), "trie-children")
    above = nodes.where("n_children > 0").select(
        F.col("node_a").alias("parent_a"), F.col("node_b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"),
        F.col("weight").alias("parent_weight"), F.col("n_children").alias("n_with_key"))
    return join_per_key(nodes, above, ["parent_a", "parent_b"], nodes.count(), "left")


def _in_blocks(nodes: DataFrame, turns: DataFrame, block: int) -> DataFrame:
    """``nodes`` with the top node of their block: the last one on the way down that crosses a multiple of ``block``."""
    crosses = F.col("depth") == 0
    crosses = crosses | (F.floor(F.col("weight") / block) != F.floor(F.col("parent_weight") / block))
    nodes = stored(nodes.withColumn("is_top", crosses), "trie-tops")
    met = join_per_key(turns.select("conv_id", "place", "node_a", "node_b"), nodes.withColumn(
        "n_with_key", F.col("n_convs")).withColumnRenamed("conv_id", "first_member"), ["node_a", "node_b"], turns.count())
    top = F.struct("depth", F.col("node_a").alias("a"), F.col("node_b").alias("b"), "weight")
    root = nodes.where("depth = 0").withColumn("top", top)
    met = running(met.withColumn("top", F.when(F.col("is_top"), top)), ["top"], F.max, F.greatest)
    met = met.where("conv_id = first_member").join(F.broadcast(root.select(F.col("top").alias("root"))), how="cross")
    found = met.withColumn("top", F.coalesce("top", "root")).select(root.columns).unionByName(root)
    return found.select("*", F.col("top.a").alias("top_a"), F.col("top.b").alias("top_b"),
                        ((F.col("top.depth") == 0) | (F.col("top.weight") >= block)).alias("large")).drop("top")


def _plus(nodes: DataFrame, parts: DataFrame) -> DataFrame:
    """Add the totals of blocks to the node above each block."""
    sums = parts.groupBy(F.col("parent_a").alias("node_a"), F.col("parent_b").alias("node_b")).agg(
        F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_tokens"))
    return nodes.join(sums, ["node_a", "node_b"], "left").withColumns({
        "n_leaves": F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0)),
        "saved_tokens": F.col("saved_tokens") + F.coalesce("more_tokens", F.lit(0))}).drop("more_leaves", "more_tokens")


def _add_up_subtrees(nodes: DataFrame) -> DataFrame:
    """Roll ``n_leaves`` and ``saved_tokens`` up the trie, block by block.

    Blocks below the block size hang from others and are added to the node above them.
    The others are few enough for one task, which adds up the tree of blocks.
    """
    def totals(of: DataFrame) -> DataFrame:
        edge = F.max(F.when(F.col("is_top"), F.struct("parent_a", "parent_b", "depth"))).alias("edge")
        return of.groupBy("top_a", "top_b").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"),
                                                edge).select("*", "edge.*").drop("edge")

    nodes = stored(_plus(nodes, totals(nodes.where("not large"))), "trie-blocks")
    large = stored(totals(nodes.where("large")), "large-blocks")
    where = nodes.select(F.col("node_a").alias("parent_a"), F.col("node_b").alias("parent_b"),
                         F.col("top_a").alias("above_a"), F.col("top_b").alias("above_b"))
    edges = where.join(F.broadcast(large), ["parent_a", "parent_b"])
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    edges = edges.unionByName(large.where("depth = 0").withColumns({"above_a": none, "above_b": none}))
    tree = edges.select(
        zero.alias("conv_id"), "depth", zero.alias("parent_conv_id"), zero.alias("n_convs"), zero.alias("n_children"),
        F.col("top_a").alias("node_a"), F.col("top_b").alias("node_b"), F.col("above_a").alias("parent_a"),
        F.col("above_b").alias("parent_b"), (F.col("depth") == 0).alias("is_top"), zero.alias("top_a"), zero.alias("top_b"),
        "n_leaves", "saved_tokens")
    summed = tree.coalesce(1).sortWithinPartitions("depth").mapInArrow(_roll_up, TRIE).select(
        F.col("node_a").alias("top_a"), F.col("node_b").alias("top_b"), "n_leaves", "saved_tokens")
    hanging = large.where("depth > 0").select("top_a", "top_b", "parent_a", "parent_b").join(summed, ["top_a", "top_b"])
    ready = _plus(nodes, hanging).repartition("top_a", "top_b").sortWithinPartitions("top_a", "top_b", "depth")
    return ready.mapInArrow(_roll_up, TRIE)


def _digests(ends: DataFrame) -> DataFrame:
    """``node_a, node_b, ends_sha256`` over the ascending, comma-joined ids of conversations that end at a node.

    Ids are joined in parallel by ranges; a task then hashes each node's pieces in turn.
    """
    def digest(batches):
        current, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("node_a", "node_b", "ids"))):
                if (a, b) == current:
                    state.update(b",")
                else:
                    done += [(*current, state.hexdigest())] if current else []
                    current, state = (a, b), hashlib.sha256()
                state.update(ids.encode())
            yield _hashed(done)
        yield _hashed([(*current, state.hexdigest())] if current else [])

    ranges = ends.repartitionByRange("node_a", "node_b", "conv_id").withColumn("part", F.spark_partition_id())
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    pieces = ranges.groupBy("node_a", "node_b", "part").agg(ids)
    return pieces.repartition("node_a", "node_b").sortWithinPartitions("node_a", "node_b", "part").mapInArrow(
        digest, "node_a long, node_b long, ends_sha256 string")


def _hashed(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                                       pa.array([r[2] for r in rows], pa.string())], ["node_a", "node_b", "ends_sha256"])


def prefix_trie(turns: DataFrame, convs: DataFrame, block: int = BLOCK_TURNS) -> DataFrame:
    """Every node of the trie of ``turns`` (see :func:`whole_conversations`); nothing without conversations.

    ``conv_id`` is the smallest member and ``depth`` the number of turns, so the two name
    a node's turns.  ``saved_tokens`` adds up, over the subtree, the words of each node's
    last turn times its members but one.  ``ends_sha256`` names the members that end there.
    """
    mixed = {"node_a": F.xxhash64("place", "turn_a", "turn_b"), "node_b": F.xxhash64("turn_b", "turn_a", "place", F.lit(2))}
    steps = turns.withColumns(mixed).withColumns({"step_a": F.col("node_a"), "step_b": F.col("node_b")})
    keyed = running(steps, ["node_a", "node_b"], F.bit_xor, lambda here, before: here.bitwiseXOR(F.coalesce(before, F.lit(0))))
    turns = stored(keyed.withColumns({"parent_a": F.col("node_a").bitwiseXOR(F.col("step_a")),
                                      "parent_b": F.col("node_b").bitwiseXOR(F.col("step_b"))}), "trie-turns")
    nodes = stored(_trie_nodes(turns, convs).withColumns({
        "n_leaves": (F.col("n_children") == 0).cast("long"),
        "saved_tokens": (F.col("n_convs") - 1) * F.col("n_words")}), "trie-edges")
    weight = nodes.where("depth = 0").select("weight").first()
    if weight is None:
        return nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                            F.lit("").alias("ends_sha256"))
    rolled = _add_up_subtrees(_in_blocks(nodes, turns, max(block, math.isqrt(weight[0]))))
    zero = F.lit(0).cast("long")
    ends = turns.groupBy("conv_id").agg(F.bit_xor("step_a").alias("node_a"), F.bit_xor("step_b").alias("node_b")).unionByName(
        convs.where("n_turns = 0").select("conv_id", zero.alias("node_a"), zero.alias("node_b")))
    return rolled.join(_digests(ends), ["node_a", "node_b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """The prefix trie of ``conv_id, turn, role, text`` as they are."""
    return prefix_trie(*whole_conversations(stored(number_turns(conversations), "numbered-turns")))


def shared_opening_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix trie of all ``conversations`` after groups of them were given common openings."""
    turns = stored(number_turns(read_table(spark, data_dir, "conversations")), "numbered-turns")
    rebuilt, convs = with_shared_openings(turns)
    return prefix_trie(rebuilt, convs)
