"""The manifest's roots and proofs against a tree built in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from sheetloom.llm import merkle_manifest as merkle


def hashed(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves, width):
    """The root, and for each leaf the siblings to its left and right on each level."""
    paths, below, nodes = [[] for _ in leaves], [[n] for n in range(len(leaves))], leaves
    while len(nodes) > 1:
        runs = [range(start, min(start + width, len(nodes))) for start in range(0, len(nodes), width)]
        for run in runs:
            for node in run:
                for leaf in below[node]:
                    paths[leaf].append(([nodes[n] for n in run if n < node], [nodes[n] for n in run if n > node]))
        below = [[leaf for n in run for leaf in below[n]] for run in runs]
        nodes = [hashed(*(nodes[n] for n in run)) for run in runs]
    return nodes[0], paths


def plain_manifest(leaves, width):
    """(leaf, subroot, root, siblings) of all rows of (group, key, leaf)."""
    groups = {}
    for group, key, leaf in sorted(leaves, key=lambda row: (row[1] is not None, row[1] or 0, row[2])):
        groups.setdefault(group, []).append(leaf)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [plain_tree(groups[name], width) for name in names]
    root, above = plain_tree([subroot for subroot, _ in trees], width)
    return root, sorted(
        (leaf, subroot, [sorted(left) + ["|"] + sorted(right) for left, right in path + more])
        for name, (subroot, paths), more in zip(names, trees, above)
        for leaf, path in zip(groups[name], paths)
    )


@pytest.mark.parametrize("width", [2, 3, 4])
def test_equals_plain_tree(spark, width):
    sizes = {"a": 28, "b": 1, None: 4, "é": 9, "": 2, "B": 3}
    rows = [(group, key, hashed(str(group), str(key))) for group, size in sizes.items() for key in range(size)]
    rows += [("a", 3, rows[3][2]), ("a", None, hashed("no key"))]
    table = spark.createDataFrame(rows, "source string, key long, leaf string")
    found = merkle.manifest(table.repartition(5), "source", "key", width).collect()
    root, expected = plain_manifest(rows, width)
    assert {row.root for row in found} == {root}
    siblings = lambda text: sorted(text[n : n + 64] for n in range(0, len(text), 64))
    assert expected == sorted(
        (row.leaf, row.subroot, [siblings(step.left) + ["|"] + siblings(step.right) for step in row.path]) for row in found
    )


def test_every_change_is_found(spark, odd_docs):
    docs = odd_docs.withColumn("lang", F.lit(None).cast("string")).withColumn("subroot", F.lit("extra"))
    assert all(row.verified for row in merkle.audit_copy(docs, docs).collect())
    changes = {
        "text": F.when(F.col("doc_id") == 3, "two").otherwise(F.col("text")),
        "n_chars": F.when(F.col("doc_id") == 3, None).otherwise(F.col("n_chars")),
        "lang": F.when(F.col("doc_id") == 3, "").otherwise(F.col("lang")),
        "source": F.when(F.col("doc_id") == 3, "s").otherwise(F.col("source")),
    }
    for name, change in changes.items():
        audit = merkle.audit_copy(docs, docs.withColumn(name, change)).collect()
        assert [row.doc_id for row in audit if not row.verified] == [3]
        assert len(audit) == docs.count()


def test_lost_rows_and_empty_tables(spark, odd_docs):
    docs = odd_docs.withColumn("lang", F.lit("en"))
    lost = [row for row in merkle.audit_copy(docs, docs.where("doc_id != 4 or doc_id is null")).collect() if not row.verified]
    assert [(row.doc_id, row.folded_root) for row in lost] == [(4, None)]
    assert merkle.audit_copy(docs.limit(0), docs).collect() == []


def test_leaf_has_the_length_of_each_value(spark):
    row = spark.createDataFrame([(7, "é", None)], "doc_id long, text string, lang string")
    assert row.select(merkle.leaf_hash(("doc_id", "text", "lang"))).first()[0] == hashed("1:7", "2:é", "-")
