"""A hash tree over a dataset, which proves single rows against one root.

Each row is a leaf.  The leaves of a group (such as a source) form a tree, and
the roots of all groups form another one above them.  Every level is a table of
numbered nodes.  A join of that table with itself, shifted by the slots of a run,
puts the siblings of a run next to its first node, which then emits the parent.
A row's proof is the list of siblings on its way up: with them anyone can compute
the root from the row alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetloom.llm.common import stored
from sheetloom.operators.numbering import number_rows

#: Nodes of a run that share a parent.
WIDTH = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_PATH = "array<struct<left:string,right:string>>"


def leaf_hash(fields: tuple[str, ...]) -> Column:
    """SHA-256 over some columns, each with its length in bytes before it; ``-`` for a null."""
    values = [F.col(field).cast("string") for field in fields]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def _parents(nodes: DataFrame, width: int) -> DataFrame:
    """The next level above nodes with ``tree``, ``position``, ``size`` (nodes of the tree) and ``hash``."""
    slot = F.col("position") % width
    runs = nodes.where(slot == 0).select("tree", "position", "size", F.col("hash").alias("hash0"))
    for shift in range(1, width):
        # The first node of the run: one less in pairs is one bit flipped.
        first = F.col("position").bitwiseXOR(F.lit(1)) if width == 2 else F.col("position") - shift
        shifted = nodes.where(slot == shift).select("tree", first.alias("position"), F.col("hash").alias(f"hash{shift}"))
        runs = runs.join(shifted, ["tree", "position"], "left")
    children = F.array_compact(F.array(*[f"hash{k}" for k in range(width)]))
    return runs.select(
        "tree", F.floor(F.col("position") / width).alias("position"), F.ceil(F.col("size") / width).alias("size"), children.alias("children")
    ).withColumn("hash", F.sha2(F.array_join("children", ""), 256))


def grow(leaves: DataFrame, width: int) -> list[DataFrame]:
    """All levels of the trees over ``leaves``, each a stored table; finished trees drop out."""
    levels, most = [leaves], leaves.agg(F.max("size")).first()[0] or 0
    while most > 1:
        levels.append(stored(_parents(levels[-1].where("size > 1"), width), "tree-level"))
        most = -(-most // width)
    return levels


def tree_roots(levels: list[DataFrame]) -> DataFrame:
    """``tree``, ``root`` and the ``level`` it stands on."""
    roots = [nodes.where("size = 1").select("tree", F.col("hash").alias("root"), F.lit(k).alias("level")) for k, nodes in enumerate(levels)]
    everything = roots[0]
    for more in roots[1:]:
        everything = everything.union(more)
    return everything


def with_paths(levels: list[DataFrame], roots: DataFrame, width: int) -> DataFrame:
    """The leaves with the ``root`` of their tree and their ``path``.

    A path lists the siblings to the ``left`` and ``right`` on each level, from
    the leaf up.  ``roots`` has ``level``, ``tree``, ``root`` and the ``path``
    that goes on above it.
    """
    above = None
    for k in range(len(levels) - 1, -1, -1):
        ends = roots.where(F.col("level") == k).select(
            "tree", F.lit(-1).cast("long").alias("parent"), F.lit(None).cast("array<string>").alias("run"), "root", "path"
        )
        above = ends if above is None else above.union(ends)
        slot = (F.col("position") % width).cast("int")
        step = F.struct(
            F.array_join(F.slice("run", 1, slot), "").alias("left"), F.array_join(F.slice("run", slot + 2, width), "").alias("right")
        )
        path = F.when(F.col("run").isNull(), F.col("path")).otherwise(F.concat(F.array(step), "path"))
        parent = F.when(F.col("size") == 1, F.lit(-1)).otherwise(F.floor(F.col("position") / width))
        nodes = levels[k].withColumn("parent", parent).join(above, ["tree", "parent"]).withColumn("path", path)
        above = nodes.select("tree", F.col("position").alias("parent"), F.col("children").alias("run"), "root", "path") if k else None
    return nodes.drop("parent", "run")


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def manifest(leaves: DataFrame, group: str, key: str, width: int = WIDTH) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to rows that have a ``leaf`` hash.

    Leaves of one ``group`` stand in the order of ``key``, and groups in the
    order of their names, null first.  Rows with one key stand in the order of
    their hashes, so that the same rows always give the same root.  An empty
    table gives no row.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    named = leaves.withColumns({"tree": tree, "hash": F.col("leaf")})
    levels = grow(stored(number_rows(named, ["tree"], [key, "hash"], "position", "size"), "tree-leaves"), width)
    subroots = stored(tree_roots(levels), "subroots")
    tops = subroots.select(
        F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("level").alias("at"), F.col("root").alias("hash")
    )
    upper = grow(stored(number_rows(tops, [], ["group"], "position", "size"), "tree-leaves"), width)
    root = tree_roots(upper).withColumn("path", F.array().cast(_PATH))
    ends = with_paths(upper, root, width).select(
        F.col("at").alias("level"), F.col("group").alias("tree"), F.struct(F.col("hash").alias("subroot"), "root").alias("root"), "path"
    )
    proven = with_paths(levels, stored(ends, "subroot-paths"), width)
    return proven.select(*leaves.columns, "root.subroot", "root.root", "path")


def audit_copy(docs: DataFrame, copy: DataFrame, fields: tuple[str, ...] = FIELDS, group: str = "source", key: str = "doc_id") -> DataFrame:
    """Prove each row of a copy against the manifest of the original.

    Returns ``key``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (a digest
    of all siblings on the path), ``folded_root``, which follows from the row in
    the copy, and ``verified``.  A row that the copy lacks has no folded root and
    is not verified.  Where a key repeats, an unchanged row meets itself, and a
    changed one the smallest hash that the copy has under the key.
    """
    hashed = docs.select(F.col(key), F.col(group).alias("group"), leaf_hash(fields).alias("leaf"))
    received = stored(copy.select(F.col(key).alias("_key"), leaf_hash(fields).alias("received")).distinct(), "copy-leaves")
    same = received.select(F.col("_key"), F.col("received").alias("same"))
    first = received.groupBy(F.col("_key").alias("_first")).agg(F.min("received").alias("received"))
    leaves = (
        hashed.join(same, hashed[key].eqNullSafe(same["_key"]) & (hashed["leaf"] == same["same"]), "left")
        .join(first, hashed[key].eqNullSafe(first["_first"]), "left")
        .select(hashed[key], "group", "leaf", F.coalesce("same", "received").alias("received"))
    )
    proven = manifest(stored(leaves, "leaves"), "group", key)
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), "")
    return proven.select(
        key, "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded(F.col("received"), F.col("path")).alias("folded_root")
    ).withColumn("verified", F.col("root").eqNullSafe(F.col("folded_root")))
