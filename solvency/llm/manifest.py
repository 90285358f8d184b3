"""A manifest that proves which documents a dataset holds: a tree of digests.

Every document is a leaf, the digest of its fields. The leaves of a group (such as
a source) stand in id order; each run of three neighbours becomes one node, the
digest of the three, until one is left: the group's subroot. The subroots of all
groups, in group order, make one root in the same way. With the siblings met on
the way up, anybody can tell from one document whether it belongs to the root.

A node lies on the row of its first leaf, so at each level the siblings of a node
are a fixed number of rows away: ``lag`` and ``lead`` with that offset, masked by
the node's slot in its run and by the length of the run, supply them. One window
serves ``CHUNK`` leaves and six levels. The nodes it ends with are the rows of the
next pass, so no group, however large, meets in one task.

Defined results: null fields are told apart from empty ones; rows are ordered by
id, then digest, nulls first, and repeated rows are leaves of their own; a null
group is a group and comes first; very long texts are hashed whole; an empty table
gives no rows. Only the named columns are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solvency.llm.frames import staged
from solvency.operators.ranking import rank_within

RUN = 3
LEVELS = 6
CHUNK = RUN ** LEVELS

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(fields: tuple = FIELDS) -> Column:
    """SHA-256 of a row's fields, each written as its length in bytes, a colon and itself; null is ``-``."""
    texts = [F.col(f).cast("string") for f in fields]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings in ``path``."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def siblings(path: Column) -> Column:
    """All digests of a path in one string, level by level, left to right."""
    return F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), "")


def _climbed(nodes: DataFrame, groups: list) -> DataFrame:
    """Each node's siblings over six levels, and on the first row of a chunk the node above it.

    ``nodes`` holds ``place`` (from 0) and ``total`` within the group, and ``digest``.
    """
    rows = nodes.withColumns({"chunk": F.floor(F.col("place") / CHUNK), "top": F.col("digest")})
    within = Window.partitionBy(*groups, "chunk").orderBy("place")
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    node, steps = F.col("top"), []
    for level in range(LEVELS):
        offset = RUN ** level
        slot, joined = F.floor(F.col("place") / offset) % RUN, F.col("total") > offset
        # Past the end of a run of fewer than three there is nothing to add.
        left, right = (
            [F.coalesce(move(node, n * offset).over(within), F.lit("")) for n in range(1, RUN)] for move in (F.lag, F.lead))
        before = F.when(slot == 0, "").when(slot == 1, left[0]).otherwise(F.concat(left[1], left[0]))
        after = F.when(slot == 0, F.concat(*right)).when(slot == 1, right[0]).otherwise("")
        # Only a node's first row knows its siblings; the rows under it look back to that one.
        known = F.when(node.isNotNull() & joined, F.struct(before.alias("before"), after.alias("after")))
        rows = rows.withColumn(f"step{level}", known)
        parent = F.when(slot == 0, F.sha2(F.concat(node, F.col(f"step{level}.after")), 256))
        rows = rows.withColumn("top", F.when(joined, parent).otherwise(node))
        steps.append(F.last(f"step{level}", ignorenulls=True).over(so_far))
    return rows.withColumn("path", F.array_compact(F.array(*steps))).drop("digest", *[f"step{i}" for i in range(LEVELS)])


def _same(left: DataFrame, right: DataFrame, pairs: list) -> Column:
    on = F.lit(True)
    for a, b in pairs:
        on = on & left[a].eqNullSafe(right[b])
    return on


def _with_paths(nodes: DataFrame, groups: list, above=None) -> DataFrame:
    """Every node with its whole ``path`` and the ``root`` it leads to.

    ``above`` takes one row per group (``groups``, ``subroot``) and adds the ``path`` and
    ``root`` over it; without it, the group's top is the root.
    """
    passes = []
    while True:
        climbed = staged(_climbed(nodes, groups), "manifest")
        passes.append(climbed)
        nodes = climbed.where(F.col("place") % CHUNK == 0).select(
            *groups, F.col("chunk").alias("place"), F.ceil(F.col("total") / CHUNK).alias("total"), F.col("top").alias("digest"))
        if climbed.where(F.col("total") > CHUNK).isEmpty():
            break
    tops = nodes.select(*groups, "place", F.col("digest").alias("subroot"))
    found = above(tops) if above else tops.select(
        *groups, "place", "subroot", F.array().cast(climbed.schema["path"].dataType).alias("path"), F.col("subroot").alias("root"))
    for climbed in reversed(passes):
        upper = found.select(*[F.col(c).alias(f"up_{c}") for c in (*groups, "place", "subroot", "path", "root")])
        on = _same(climbed, upper, [*((g, f"up_{g}") for g in groups), ("chunk", "up_place")])
        found = climbed.join(upper, on).withColumn("path", F.concat("path", "up_path")).select(
            *[c for c in climbed.columns if c not in ("top", "chunk", "total", "path")], "path",
            F.col("up_subroot").alias("subroot"), F.col("up_root").alias("root"))
    return found


def _placed(rows: DataFrame, groups: list, order: list) -> DataFrame:
    ranked = rank_within(rows, groups, order, rank_col="place", ties="row_number", total_col="total")
    return ranked.withColumn("place", F.col("place") - 1)


def build_manifest(docs: DataFrame, fields: tuple = FIELDS, id_col: str = "doc_id", group_col: str = "source") -> DataFrame:
    """``(id, leaf, path, subroot, root)`` of every document.

    ``path`` lists the siblings from the leaf to the root: the digests before and
    after the own one at each level.
    """
    leaves = docs.select(F.col(id_col).alias("id"), F.col(group_col).alias("group"), leaf_digest(fields).alias("digest"))
    leaves = leaves.withColumn("leaf", F.col("digest"))

    def over_groups(tops: DataFrame) -> DataFrame:
        subroots = tops.select("group", F.col("subroot").alias("digest"), F.col("subroot").alias("own"))
        return _with_paths(_placed(subroots, [], ["group"]), []).select(
            "group", F.lit(0).alias("place"), F.col("own").alias("subroot"), "path", "root")

    found = _with_paths(_placed(leaves, ["group"], ["id", "digest"]), ["group"], over_groups)
    return found.select("id", "leaf", "path", "subroot", "root")


def verify_documents(manifest: DataFrame, docs: DataFrame, fields: tuple = FIELDS, id_col: str = "doc_id") -> DataFrame:
    """The manifest's rows with the root that the documents at hand lead to, and whether it is the same.

    Both are null for a document that is not at hand. Rows that share an id are
    compared in order of their digests.
    """
    at_hand = docs.select(F.col(id_col).alias("held_id"), leaf_digest(fields).alias("held"))
    at_hand = at_hand.withColumn("held_copy", F.row_number().over(Window.partitionBy("held_id").orderBy("held")))
    known = manifest.withColumn("copy", F.row_number().over(Window.partitionBy("id").orderBy("leaf")))
    found = known.join(at_hand, _same(known, at_hand, [("id", "held_id"), ("copy", "held_copy")]), "left")
    return found.withColumn("folded_root", F.when(F.col("held").isNotNull(), folded_root(F.col("held"), F.col("path")))).select(
        *manifest.columns, "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
