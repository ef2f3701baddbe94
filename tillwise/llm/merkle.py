"""A Merkle tree (Merkle 1987) over a dataset, with an inclusion proof for every row. Runs entirely in the JVM.

Each source has its own tree with leaves ordered by ``doc_id``. The roots of these trees (subroots), ordered by
the source's UTF-8 bytes with null first, are the leaves of a top-level tree. While a level has multiple nodes,
each *run* of ``fanout`` consecutive siblings (the last may be shorter) is hashed into a parent node. Digests are
lowercase hex SHA-256 and are concatenated as strings.

Leaf positions come from bitmap ranks. A position determines the run and the slot within it, so each level takes
one aggregation by run. Proofs are then propagated top-down and reach their full size only in the last step.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    lit,
    map_from_entries,
    octet_length,
    posexplode,
    sequence,
    sha2,
    size,
    struct,
    transform,
    when,
)

from tillwise.llm.bitmap_ranks import bitmap_ranks
from tillwise.llm.frames import let
from tillwise.operators.ordering import with_rank
from tillwise.operators.stored import materialise_with_stats, tidy, written

# The concatenated digests of a node's left and right siblings, for each level from the leaf up.
PROOF_TYPE = "array<struct<left string, right string>>"


@dataclass(frozen=True)
class Manifest:
    """The materialised levels of the per-source trees and the top-level tree, each ordered bottom-up.

    A level has one ``(group, run, slots)`` row per run. A slot holds a ``digest``, the row count of its
    subtree in ``n_rows`` and, at the leaf level, the ``entry`` it represents.
    """

    source_levels: Sequence[DataFrame]
    top_levels: Sequence[DataFrame]
    fanout: int

    @property
    def root(self) -> str | None:
        """The root digest of the dataset, or None if it is empty."""
        return next(
            (
                row.digest
                for row in _compute_parent_nodes(self.top_levels[-1])
                .select("node.digest")
                .collect()
            ),
            None,
        )

    def sources(self) -> DataFrame:
        """Return ``(source, n_rows, subroot)`` per source. A row changes if and only if that source's data does."""
        return _compute_parent_nodes(self.source_levels[-1]).selectExpr(
            "group.source", "node.n_rows", "node.digest AS subroot"
        )

    def proofs(self) -> DataFrame:
        """Return ``(doc_id, source, note, position, leaf, subroot, root, proof)`` for every row of the dataset."""
        root_df = _compute_parent_nodes(self.top_levels[-1]).select(
            "group",
            col("node.digest").alias("root"),
            array().cast(PROOF_TYPE).alias("proof"),
        )
        subroots = _propagate_proofs(self.top_levels, root_df, self.fanout).selectExpr(
            "node.entry AS group", "node.digest AS subroot", "root", "proof"
        )
        return _propagate_proofs(self.source_levels, subroots, self.fanout).selectExpr(
            "node.entry.doc_id",
            "group.source",
            "node.entry.note",
            "position",
            "node.digest AS leaf",
            "subroot",
            "root",
            "proof",
        )


def record_digest(*fields: Column) -> Column:
    """Hash the fields with SHA-256, encoding each as ``<UTF-8 length>:<text>``, or as ``-`` if null."""
    texts = (field.cast("string") for field in fields)
    length_prefixed = (
        coalesce(concat(octet_length(text), lit(":"), text), lit("-")) for text in texts
    )
    return sha2(concat(*length_prefixed), 256)


def document_leaf(text_col: str = "text") -> Column:
    """Compute a document's leaf digest from its ``doc_id``, ``source``, ``lang``, ``n_chars`` and text."""
    return record_digest(*map(col, ("doc_id", "source", "lang", "n_chars", text_col)))


def build_manifest(
    docs: DataFrame, leaf: Column, fanout: int = 16, note: Column | None = None
) -> Manifest:
    """Build the Merkle trees over the ``leaf`` digests of rows with an integer ``doc_id`` and a ``source``.

    ``note`` is a small value returned with the row's proof; other columns are ignored. Texts are read only
    once, for hashing, so their length does not matter. Null sources form their own group, and null ids sort
    first. Rows that share an id, including exact duplicates, become separate leaves ordered by digest.
    Empty input produces no root and no proofs.
    """
    if fanout < 2:
        raise ValueError(f"a run has at least two nodes, got {fanout}")
    note = lit(None).cast("string") if note is None else note
    rows = docs.select(struct("source"), col("doc_id").cast("long"), leaf, note).toDF(
        "group", "id", "leaf", "note"
    )
    rows, id_range = materialise_with_stats(
        rows, written, lowest=F.min("id"), highest=F.max("id")
    )
    leaves = bitmap_ranks(
        rows, id_range["lowest"] or 0, id_range["highest"] or 0, "leaf"
    ).selectExpr(
        "group",
        "position",
        "struct(leaf AS digest, 1L AS n_rows, struct(id AS doc_id, note) AS entry) AS node",
    )
    source_levels = _build_levels(leaves, fanout)
    subroots = with_rank(
        _compute_parent_nodes(source_levels[-1]), ["group"]
    ).selectExpr(
        "0 AS group",
        "rank_no - 1 AS position",
        "struct(node.digest, node.n_rows, group AS entry) AS node",
    )
    return Manifest(source_levels, _build_levels(subroots, fanout), fanout)


@tidy
def verify_texts(docs: DataFrame, presented: str, fanout: int = 16) -> DataFrame:
    """Verify each text in the ``presented`` column against the manifest built from ``docs``.

    Returns ``(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified)``. Null and empty texts are
    distinct; other edge cases are handled as in ``build_manifest``.
    """
    proofs = build_manifest(
        docs, document_leaf(), fanout, note=document_leaf(presented)
    ).proofs()
    digests = {
        "proof_sha256": proof_digest(col("proof")),
        "folded_root": folded_root(col("note"), col("proof")),
    }
    digests_df = proofs.withColumns(digests).select(
        "doc_id", "leaf", "subroot", "root", *digests
    )
    return digests_df.withColumn("verified", col("folded_root") == col("root"))


def folded_root(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof. It matches the dataset's root only if the leaf is unchanged."""
    return aggregate(
        proof,
        leaf,
        lambda acc, step: sha2(concat(step["left"], acc, step["right"]), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Hash a proof's sibling digests, concatenated level by level and from left to right."""
    return sha2(
        concat_ws(
            "", transform(proof, lambda step: concat(step["left"], step["right"]))
        ),
        256,
    )


def _build_levels(nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """Build tree levels bottom-up from ``(group, position, node)`` rows until every group fits in a single run."""

    def to_ordered_array(nodes_by_slot: Column) -> Column:
        return transform(
            sequence(lit(0), size(nodes_by_slot) - 1), lambda slot: nodes_by_slot[slot]
        )

    slot = (col("position") % fanout).cast("int")
    run = expr(f"position div {fanout} AS run")
    slots = let(
        map_from_entries(collect_list(struct(slot, "node"))), to_ordered_array
    ).alias("slots")
    levels, last_run = [], 1
    while last_run:
        runs = (
            nodes.select("*", run)
            .repartition("group", "run")
            .groupBy("group", "run")
            .agg(slots)
        )
        level, stats = materialise_with_stats(runs, written, last_run=F.max("run"))
        levels.append(level)
        nodes = _compute_parent_nodes(level)
        last_run = stats["last_run"]
    return levels


def _is_singleton_group() -> Column:
    """Return whether the run's group has a single node, which is promoted to the next level without rehashing."""
    return expr("run = 0 AND size(slots) = 1")


def _compute_parent_nodes(level: DataFrame) -> DataFrame:
    child_digests = concat_ws("", "slots.digest")
    digest = when(_is_singleton_group(), child_digests).otherwise(
        sha2(child_digests, 256)
    )
    n_rows = aggregate(
        "slots.n_rows", lit(0).cast("long"), lambda acc, count: acc + count
    )
    node = struct(digest.alias("digest"), n_rows.alias("n_rows"))
    return level.select("group", col("run").alias("position"), node.alias("node"))


def _propagate_proofs(
    levels: Sequence[DataFrame], roots: DataFrame, fanout: int
) -> DataFrame:
    """Propagate each group's row in ``roots`` to its ``(position, node)`` leaves, prepending siblings to ``proof``."""
    passthrough_cols = [name for name in roots.columns if name != "proof"]
    digests = col("digests")
    slot = col("slot")
    proof_step = struct(
        concat_ws("", F.slice(digests, 1, slot)).alias("left"),
        concat_ws("", F.slice(digests, slot + 2, fanout)).alias("right"),
    )
    nodes = roots.withColumn("position", lit(0).cast("long"))
    for level in reversed(levels):
        # Force a sort-merge join: Spark greatly underestimates the size of the proofs and might broadcast them.
        parents = nodes.select(
            *passthrough_cols, "proof", col("position").alias("run")
        ).hint("merge")
        runs = level.join(parents, ["group", "run"]).withColumns(
            {"digests": col("slots.digest"), "lone": _is_singleton_group()}
        )
        nodes = runs.select("*", posexplode("slots").alias("slot", "node")).select(
            *passthrough_cols,
            when(col("lone"), col("proof"))
            .otherwise(array_prepend("proof", proof_step))
            .alias("proof"),
            (col("run") * fanout + slot).alias("position"),
            "node",
        )
    return nodes
