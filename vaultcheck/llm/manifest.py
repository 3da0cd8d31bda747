"""A manifest of hash trees over a dataset, and the check of received rows against it.

Every row is a leaf. The rows of one group (a source, say) form a tree in which each node is the hash of
up to three children; the groups' roots form one more tree, whose root stands for the whole dataset.

Levels are built and stored eight at a time: each stored row is a node with a link to its ancestor
eight levels up and the siblings on the way there. A recursive query then climbs these links from every
leaf to the root, appends the siblings, and hashes them together with what was received.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import shared_dir

FAN = 3
LEVELS = 8                # built by one task at a time
TOP = -1                  # the tree over the groups' roots
SPREAD = 10_000           # neighbouring leaves that may meet at one stored row
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

# One climber per leaf. The run number spreads climbers that meet at the same node.
CLIMB = """
WITH RECURSIVE climb(id, leaf, tree, run, node, folded, siblings) AS (
    SELECT id, hash, tree, run, parent, {fold_received}, {append_first} FROM {leaves}
    UNION ALL
    SELECT c.id, c.leaf, c.tree, c.run, n.parent, {fold_next}, {append_next}
    FROM climb c JOIN {nodes} n ON c.run = n.run AND c.node = n.node
)
SELECT id, leaf, tree, folded, sha2(lower(hex(siblings)), 256) AS proof FROM climb WHERE node.tree = {top} AND node.level = {height}
"""
FOLD = ("aggregate({way}siblings, {start}, (h, s) -> "
        "unhex(sha2(concat(lower(hex(s.before)), lower(hex(h)), lower(hex(s.after))), 256)))")
APPEND = "aggregate({way}siblings, {start}, (all, s) -> concat(all, s.before, s.after))"

# Only a root stands above all rows of its tree.
IS_ROOT = "last - first + 1 = rows_below"
ROOT = ["tree", "level", "hash", "first", "last"]
SIBLINGS = pa.list_(pa.struct([("before", pa.binary()), ("after", pa.binary())]))
LINK = pa.struct([("tree", pa.int64()), ("level", pa.int32()), ("place", pa.int64())])


def row_hash(columns: list[Column]) -> Column:
    """SHA-256 of a row's values, each as its length in bytes, a colon and its text; NULL is a dash."""
    texts = [c.cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                                     for t in texts]), 256))


def numbered(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """Rows with their place in ascending order from 0, NULL first, without sorting them in one task."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by = [F.asc_nulls_first(c) for c in order]
    # The high bits of this id are the partition, the low ones count its rows.
    ranged = rows.repartitionByRange(parts, *by).sortWithinPartitions(*by).withColumn(
        name, F.monotonically_increasing_id()).checkpoint()
    partition = F.shiftright(F.col(name), 33)
    before = Window.orderBy("_partition").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy(partition.alias("_partition")).agg(F.count("*").alias("rows")).select(
        "_partition", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_start"))
    return ranged.withColumn("_partition", partition).join(F.broadcast(starts), "_partition").withColumn(
        name, F.col("_start") + F.col(name).bitwiseAND((1 << 33) - 1)).drop("_partition", "_start")


def _height(size: int) -> int:
    """Levels above ``size`` leaves."""
    height = 0
    while FAN ** height < size:
        height += 1
    return height


def _grow(rows: pa.Table, levels: int) -> pa.Table:
    """Link neighbouring nodes of one tree to their ancestors ``levels`` above, or the root, and add those.

    The added nodes have no parent yet. A tree's root is linked as a leaf of the tree over all groups.
    """
    rows = rows.sort_by("place")
    tree, base, size = (rows[c][0].as_py() for c in ("tree", "level", "size"))
    top = min(base + levels, _height(size))
    places, hashes = rows["place"].to_pylist(), rows["hash"].to_pylist()
    way: list[list[tuple[bytes, bytes]]] = [[] for _ in places]
    above = range(len(places))        # each row's ancestor on the current level
    for _ in range(base, top):
        parents: dict[int, list[int]] = {}
        for i, place in enumerate(places):
            parents.setdefault(place // FAN, []).append(i)
        beside, parent_of = [], []
        for number, children in enumerate(parents.values()):
            for i in children:
                beside.append((b"".join(hashes[j] for j in children if j < i), b"".join(hashes[j] for j in children if j > i)))
                parent_of.append(number)
        for i, node in enumerate(above):
            way[i].append(beside[node])
        above = [parent_of[node] for node in above]
        hashes = [hashlib.sha256("".join(hashes[i].hex() for i in children).encode()).digest() for children in parents.values()]
        places = list(parents)
    ends = [(TOP, 0, tree) if top == _height(size) and tree != TOP else (tree, top, place) for place in places]
    linked = rows.append_column("siblings", pa.array(
        [[{"before": b, "after": a} for b, a in steps] for steps in way], SIBLINGS)).append_column(
        "parent", pa.array([dict(zip(("tree", "level", "place"), ends[node])) for node in above], LINK))
    spans: list[list[int]] = []
    for node, first, last in zip(above, rows["first"].to_pylist(), rows["last"].to_pylist()):
        if node == len(spans):
            spans.append([first, last])
        spans[node][1] = last
    count = len(places)
    added = {"tree": [tree] * count, "level": [top] * count, "place": places, "size": [size] * count,
             "rows_below": [rows["rows_below"][0].as_py()] * count, "hash": hashes,
             "first": [x[0] for x in spans], "last": [x[1] for x in spans]}
    fields = linked.schema
    return pa.concat_tables([linked, pa.table([pa.array(added.get(f.name, [None] * count), f.type) for f in fields], fields)])


def _write_tree(nodes: DataFrame, largest: int, path: str, name: str, levels: int) -> DataFrame:
    """Write trees with at most ``largest`` leaves, ``levels`` at a time, and return their roots.

    Everything above the leaves' own rows lies in one small folder, which Spark can send to all tasks.
    """
    roots = []
    for step in range(max(1, -(-_height(largest) // levels))):
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema.fields)
        grown = nodes.withColumn("_run", F.floor(F.col("place") / FAN ** levels)).groupBy("tree", "_run").applyInArrow(
            lambda rows: _grow(rows.drop_columns(["_run"]), levels),
            f"{fields}, siblings array<struct<before:binary,after:binary>>, parent struct<tree:long,level:int,place:long>")
        written = f"{path}/leaves" if (name, step) == ("groups", 0) else f"{path}/nodes/part={name}{step}"
        grown.write.parquet(written)
        open_ends = nodes.sparkSession.read.parquet(written).where("parent is null")
        roots.append(open_ends.where(IS_ROOT).select(*ROOT))
        nodes = open_ends.where(f"not ({IS_ROOT})").select(*nodes.columns)
    return reduce(DataFrame.union, roots)


def write_manifest(rows: DataFrame, path: str, columns: list[str], key: str = "doc_id", group: str = "source",
                   received: dict[str, str] | None = None, levels: int = LEVELS) -> None:
    """Write the hash trees of ``rows`` as Parquet tables below the new folder ``path``.

    A leaf is the hash of ``columns``. Leaves of a group ascend by ``key``, groups by their value; NULL comes first,
    and rows of equal key are ordered by their hash. ``received`` names, for columns that were copied or sent, the
    column that holds what arrived; its hash is stored beside the leaf for `verify_manifest`. Other columns are
    ignored, whatever their names. Without rows there is a manifest without nodes. ``levels`` are built by a task at a time.
    """
    spark = rows.sparkSession
    shared_dir(spark)
    arrived = [F.col((received or {}).get(c, c)) for c in columns]
    leaves = numbered(rows.select(F.col(key).alias("id"), F.col(group).alias("group"), row_hash([F.col(c) for c in columns]).alias("hash"),
                                  row_hash(arrived).alias("received")), ["group", "id", "hash"], "number")
    groups = numbered(leaves.groupBy("group").agg(F.min("number").alias("start"), F.count("*").alias("size")), ["group"], "tree").checkpoint()
    leaves = leaves.alias("l").join(groups.alias("g"), F.col("l.group").eqNullSafe(F.col("g.group"))).select(
        "id", "received", "hash", "tree", F.lit(0).alias("level"), (F.col("number") - F.col("start")).alias("place"), "size",
        F.col("size").alias("rows_below"), F.col("number").alias("first"), F.col("number").alias("last"))
    largest, count, total = groups.agg(F.coalesce(F.max("size"), F.lit(0)), F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    roots = _write_tree(leaves, largest, path, "groups", levels)
    _write_tree(roots.select(
        F.lit(TOP).cast("long").alias("tree"), F.lit(0).alias("level"), F.col("tree").alias("place"), F.lit(count).alias("size"),
        F.lit(total).alias("rows_below"), "hash", "first", "last"), count, path, "top", levels)


def verify_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Climb from every leaf of a written manifest to the root with what was received.

    Returns per row: ``id``, ``leaf``, ``subroot`` (its group's root), ``root``, ``proof_sha256`` (hash of all siblings on
    the way, from the leaf up and left to right), ``folded_root`` (what the received row leads to) and ``verified``
    (whether that is the root). Hashes are lower-case hex. A dataset without rows gives none.
    """
    shared_dir(spark)
    roots = reduce(DataFrame.union, [spark.read.parquet(f"{path}/{part}").where(f"parent is null and {IS_ROOT}").select(*ROOT)
                                     for part in ("leaves", "nodes")])
    height, root = roots.where(F.col("tree") == TOP).select("level", "hash").first() or (0, b"")
    run = lambda column: F.floor(F.col(column) / SPREAD)
    leaves = spark.read.parquet(f"{path}/leaves").where("parent is not null").withColumn("run", run("first"))
    # The root of a single group is linked to itself.
    nodes = spark.read.parquet(f"{path}/nodes").where("size(siblings) > 0").select(
        F.struct("tree", "level", "place").alias("node"), "siblings", "parent", F.explode(F.sequence(run("first"), run("last"))).alias("run"))
    text = CLIMB.replace("{top}", str(TOP)).replace("{height}", str(height))
    for name, step, way, start in (("fold_received", FOLD, "", "received"), ("append_first", APPEND, "", "CAST('' AS BINARY)"),
                                   ("fold_next", FOLD, "n.", "c.folded"), ("append_next", APPEND, "n.", "c.siblings")):
        text = text.replace(f"{{{name}}}", step.replace("{way}", way).replace("{start}", start))
    # Spark stops a recursive query at a million rows unless told otherwise; each leaf has one row per step.
    limit = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, -1)
    try:
        climbed = spark.sql(text, leaves=leaves, nodes=nodes).checkpoint()
    finally:
        spark.conf.set(ROW_LIMIT, limit)
    as_hex = lambda column: F.lower(F.hex(column))
    subroots = roots.select("tree", as_hex("hash").alias("subroot"))
    return climbed.join(subroots, "tree").select(
        "id", as_hex("leaf").alias("leaf"), "subroot", as_hex(F.lit(root)).alias("root"),
        F.col("proof").alias("proof_sha256"), as_hex("folded").alias("folded_root"),
        (F.col("folded") == F.lit(root)).alias("verified"))
