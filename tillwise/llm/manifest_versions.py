"""Write, read and diff versioned dataset manifests, without needing the original texts."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, inline, lit, struct, when

from tillwise.llm.merkle import Manifest
from tillwise.operators.stored import store
from tillwise.sources.files import Location
from tillwise.sources.reports import replace_table

# Commit marker, written last. A manifest without this file is incomplete and is ignored.
SUMMARY_FILENAME = "manifest.json"
TREE_NAMES = ("source_levels", "top_levels")


def write_manifest(manifest: Manifest, manifest_dir: Location) -> None:
    """Write one table per tree level and a summary with the root hash. Never overwrites a committed manifest."""
    if (manifest_dir / SUMMARY_FILENAME).exists():
        raise FileExistsError(f"{manifest_dir.path} already holds a manifest")
    summary = {"root": manifest.root, "fanout": manifest.fanout}
    for tree, levels in zip(TREE_NAMES, (manifest.source_levels, manifest.top_levels)):
        summary[tree] = len(levels)
        for height, level in enumerate(levels):
            replace_table(level, manifest_dir / tree / str(height))
    (manifest_dir / SUMMARY_FILENAME).write_text(json.dumps(summary))


def read_manifest(manifest_dir: Location) -> Manifest:
    """Read a manifest. Raises ``ValueError`` if the root computed from its top level does not match the summary."""
    summary = json.loads((manifest_dir / SUMMARY_FILENAME).read_text())
    read_parquet = manifest_dir.spark.read.parquet
    trees = (
        [
            read_parquet((manifest_dir / tree / str(height)).path)
            for height in range(summary[tree])
        ]
        for tree in TREE_NAMES
    )
    manifest = Manifest(*trees, summary["fanout"])
    if manifest.root != summary["root"]:
        raise ValueError(f"the levels in {manifest_dir.path} do not lead to its root")
    return manifest


def get_latest_version(base_dir: Location) -> int:
    """Return the highest ``version=<number>`` under ``base_dir`` with a committed manifest, or 0 if there is none."""
    return max(
        (
            file.parent.partition_number
            for file in base_dir.glob(f"version=*/{SUMMARY_FILENAME}")
        ),
        default=0,
    )


def diff_manifests(before: Manifest | None, after: Manifest) -> DataFrame:
    """Return ``(source, doc_id, change)`` for each id that was ``added``, ``removed`` or ``changed`` in a source.

    Only the leaves of sources whose subroots differ are shuffled. Null sources and ids are treated as regular values.
    An id that gains or loses a duplicate row is ``changed``. If ``before`` is None, every id is ``added``.
    """
    signed_manifests = [
        (manifest, sign) for manifest, sign in ((before, -1), (after, 1)) if manifest
    ]
    subroots = _union_with_sign(
        [(manifest.sources(), sign) for manifest, sign in signed_manifests]
    )
    subroot_deltas = subroots.groupBy("source", "subroot").agg(
        F.sum("sign").alias("gain")
    )
    changed_sources = store(
        subroot_deltas.where("gain != 0")
        .select(struct("source").alias("group"))
        .distinct()
    )
    leaf_deltas = (
        _union_with_sign(
            [(manifest.source_levels[0], sign) for manifest, sign in signed_manifests]
        )
        .join(changed_sources.lookup, "group", "left_semi")
        .select("group.source", "sign", inline("slots"))
        .groupBy("source", col("entry.doc_id").alias("doc_id"), "digest")
        .agg(
            F.sum("sign").alias("gain"),
            expr("any(sign < 0) AS is_old"),
            expr("any(sign > 0) AS is_new"),
        )
    )
    change_type = (
        when(~bool_or("is_old"), "added")
        .when(~bool_or("is_new"), "removed")
        .when(bool_or(col("gain") != 0), "changed")
    )
    return (
        leaf_deltas.groupBy("source", "doc_id")
        .agg(change_type.alias("change"))
        .dropna(subset="change")
    )


def _union_with_sign(signed_frames: list[tuple[DataFrame, int]]) -> DataFrame:
    first, *rest = (
        frame.withColumn("sign", lit(sign)) for frame, sign in signed_frames
    )
    return first.unionByName(rest[0]) if rest else first
