"""Test manifests against a reference Merkle tree, and bitmap ranks against sort-based ranking."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, expr, length

from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    write_tables,
)
from tests.support import assert_same_rows, create_dataframe
from tillwise.llm import bitmap_ranks as ranking
from tillwise.llm.bitmap_ranks import bitmap_ranks
from tillwise.llm.manifest_versions import diff_manifests, read_manifest, write_manifest
from tillwise.llm.merkle import build_manifest, document_leaf, folded_root, verify_texts
from tillwise.llm.queries import manifest_release
from tillwise.sources.files import Location


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(*fields):
    return digest(
        *(
            "-" if field is None else f"{len(str(field).encode())}:{field}"
            for field in fields
        )
    )


def nulls_first(value):
    return value is not None, value.encode() if isinstance(value, str) else value


def build_reference_tree(nodes, fanout):
    """Return the Merkle root and each input node's proof as ``(left, right)`` sibling hashes per level."""
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for proof, (group_index, offset) in zip(
            proofs, (divmod(position, fanout) for position in positions)
        ):
            proof.append(
                (
                    "".join(groups[group_index][:offset]),
                    "".join(groups[group_index][offset + 1 :]),
                )
            )
        nodes, positions = [digest(*group) for group in groups], [
            position // fanout for position in positions
        ]
    return nodes[0], proofs


def compute_expected_verification(rows, fanout=16):
    """Compute the expected ``verify_texts`` output for ``(doc_id, source, lang, n_chars, text, presented)`` rows."""
    by_source, expected = defaultdict(list), Counter()
    for row in sorted(
        rows, key=lambda row: (nulls_first(row[0]), compute_leaf_hash(*row[:5]))
    ):
        by_source[row[1]].append(row)
    groups = [by_source[source] for source in sorted(by_source, key=nulls_first)]
    trees = [
        build_reference_tree([compute_leaf_hash(*row[:5]) for row in group], fanout)
        for group in groups
    ]
    root, source_proofs = build_reference_tree(
        [subroot for subroot, _ in trees], fanout
    )
    for group, (subroot, leaf_proofs), source_proof in zip(
        groups, trees, source_proofs
    ):
        for row, leaf_proof in zip(group, leaf_proofs):
            node = compute_leaf_hash(*row[:4], row[5])
            for left, right in leaf_proof + source_proof:
                node = digest(left, node, right)
            proof_hash = digest(
                *(left + right for left, right in leaf_proof + source_proof)
            )
            expected[
                row[0],
                compute_leaf_hash(*row[:5]),
                subroot,
                root,
                proof_hash,
                node,
                node == root,
            ] += 1
    return expected


def make_documents_with_n_chars(spark, rows):
    return documents(spark, rows).withColumn("n_chars", length("text"))


def assert_matches_brute_force(spark, rows, fanout=16):
    docs = make_documents_with_n_chars(spark, rows).withColumn(
        "presented", expr("if(doc_id % 3 = 0, upper(coalesce(text, '')), text)")
    )
    input_rows = docs.select(
        "doc_id", "source", "lang", "n_chars", "text", "presented"
    ).collect()
    actual = verify_texts(docs, "presented", fanout).collect()
    assert Counter(map(tuple, actual)) == compute_expected_verification(
        input_rows, fanout
    )
    return actual


@pytest.mark.parametrize("fanout", [3, 16])
def test_varying_subtree_depths_and_edge_case_rows(spark, without_broadcasts, fanout):
    # The two non-ASCII source names sort in opposite orders in UTF-8 and UTF-16.
    sizes = {"": 1, "B": 2, "a": 16, "b": 17, "～": 256, "😀": 257} | {
        f"small{i}": 1 for i in range(20)
    }
    rows = [
        (7 * n - 300, generate_text(n, 3), "ka", source)
        for source, size in sizes.items()
        for n in range(size)
    ]
    actual = assert_matches_brute_force(spark, rows + make_edge_case_rows(), fanout)
    assert {row.verified for row in actual} == {True, False}


def test_root_is_leaf_for_single_row_and_none_for_empty_input(spark):
    (row,) = assert_matches_brute_force(spark, [(1, "alone", None, None)])
    assert (row.root, row.proof_sha256) == (row.leaf, digest())
    manifest = build_manifest(make_documents_with_n_chars(spark, []), document_leaf())
    assert (
        manifest.root is None
        and manifest.proofs().collect() == manifest.sources().collect() == []
    )


def test_row_update_changes_root_and_only_its_source_subtree(spark):
    rows = [
        (doc_id, generate_text(doc_id, 5), "ka", f"site{doc_id % 3}")
        for doc_id in range(60)
    ]
    updated_rows = [(0, "changed", "ka", "site0"), *rows[:0:-1]]
    before, after = (
        build_manifest(make_documents_with_n_chars(spark, snapshot), document_leaf())
        for snapshot in (rows, updated_rows)
    )
    assert before.root != after.root
    assert [
        row[:2] for row in after.sources().subtract(before.sources()).collect()
    ] == [("site0", 20)]
    assert after.proofs().select(
        folded_root(col("leaf"), col("proof"))
    ).distinct().collect() == [(after.root,)]


def test_releases_report_changes_and_preserve_proofs(spark, tmp_path_factory, tmp_path):
    def release(rows):
        corpus_dir = write_tables(
            tmp_path_factory.mktemp("corpus"),
            documents=make_documents_with_n_chars(spark, rows),
        )
        return manifest_release(spark, corpus_dir, str(tmp_path)).collect()

    common_rows = [
        (1, "kept", "ka", "still"),
        (2, "kept", "ka", "busy"),
        (3, "twice", "ka", "busy"),
        (None, None, None, None),
    ]
    v1_rows = [*common_rows, (4, None, "ka", None), (5, "moves", "ka", "gone")]
    v2_rows = [
        *common_rows,
        common_rows[2],
        (4, "", "ka", None),
        (5, "moves", "ka", "busy"),
        (None, "new", None, "busy"),
    ]
    assert_same_rows(release(v1_rows), [(row[3], row[0], "added") for row in v1_rows])
    changed = [("busy", 3, "changed"), (None, 4, "changed")]
    assert_same_rows(
        release(v2_rows),
        [
            *changed,
            ("gone", 5, "removed"),
            ("busy", 5, "added"),
            ("busy", None, "added"),
        ],
    )
    assert release(v2_rows[::-1]) == [] and len(list(tmp_path.glob("version=*"))) == 2

    v1_dir = Location(spark, str(tmp_path / "version=1"))
    published = read_manifest(v1_dir)
    rows = [
        (doc_id, source, lang, text and len(text), text, text)
        for doc_id, text, lang, source in v1_rows
    ]
    roots_df = published.proofs().select(
        "doc_id", "leaf", "subroot", folded_root(col("leaf"), col("proof"))
    )
    assert_same_rows(
        roots_df.collect(), [row[:4] for row in compute_expected_verification(rows)]
    )
    with pytest.raises(FileExistsError):
        write_manifest(published, v1_dir)
    # Corrupt the manifest with a synthetic root hash.
    (v1_dir / "manifest.json").write_text(
        (v1_dir / "manifest.json").read_text().replace(published.root, digest())
    )
    with pytest.raises(ValueError, match="do not lead to its root"):
        read_manifest(v1_dir)


def test_empty_manifest_can_be_published(spark, tmp_path):
    write_manifest(
        build_manifest(make_documents_with_n_chars(spark, []), document_leaf()),
        Location(spark, str(tmp_path)),
    )
    published = read_manifest(Location(spark, str(tmp_path)))
    assert (
        published.root is None and diff_manifests(published, published).collect() == []
    )


def test_ranks_dense_sparse_and_extreme_ids_without_sorting(spark, monkeypatch):
    monkeypatch.delattr(ranking, "prefix_sums")
    rng = random.Random(0)
    ids = {
        "dense": range(-500, 2000),
        "sparse": {rng.randrange(-(2**63), 2**63) for _ in range(300)},
    }
    ids["extreme"] = [-(2**63), -65, -64, -1, 0, 63, 64, 2**20 - 1, 2**20, 2**63 - 1]
    df = create_dataframe(
        spark,
        [(group, row_id) for group in ids for row_id in ids[group]],
        "group string, id long",
    )
    actual = bitmap_ranks(df.repartition(5), -(2**63), 2**63 - 1, "id").collect()
    assert sorted(actual) == sorted(
        (group, row_id, n)
        for group in ids
        for n, row_id in enumerate(sorted(ids[group]))
    )


def test_ranks_skewed_duplicate_ids_by_tiebreaker(spark):
    rows = [(0, row_id, 0) for row_id in range(600)] + [
        (0, 200, tiebreaker) for tiebreaker in range(1, 300)
    ]
    actual = bitmap_ranks(
        create_dataframe(spark, rows, "group int, id long, tie int").repartition(5),
        0,
        599,
        "tie",
    ).collect()
    assert sorted(actual) == [
        (*row, position) for position, row in enumerate(sorted(rows))
    ]
