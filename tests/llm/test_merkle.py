"""Tests that manifests match in-memory Merkle trees and only modified rows fail verification."""

from __future__ import annotations

import hashlib
from collections import Counter
from itertools import batched, groupby

import pyarrow.parquet as pq
import pytest

from gablework.llm import jobs
from gablework.llm.corpus import read_corpus
from gablework.llm.merkle import LEAF_COLUMNS, Manifest, verify_proofs, write_manifest
from tests.llm.support import create_documents_df, edge_case_rows
from tests.support import collect_dicts, collect_tuples


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: dict) -> str:
    values = [row[name] for name in LEAF_COLUMNS]
    return sha256(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def build_merkle_tree(
    nodes: list[str], fanout: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each node's inclusion proof (its sibling hashes at each level)."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    sibling_groups = list(batched(nodes, fanout))
    root, parent_proofs = build_merkle_tree(
        [sha256(*group) for group in sibling_groups], fanout
    )
    return root, [
        [("".join(group[:i]), "".join(group[i + 1 :])), *proof]
        for group, proof in zip(sibling_groups, parent_proofs)
        for i in range(len(group))
    ]


def expected_manifest(
    rows: list[dict], fanout: int = 3
) -> list[tuple[dict, str, str, list]]:
    """Return the expected ``(row, subroot, root, proof)`` for every row."""

    def sort_key(row: dict) -> tuple:
        source, doc_id = row["source"], row["doc_id"]
        key_prefix = (
            source is not None,
            (source or "").encode(),
            doc_id is not None,
            doc_id or 0,
        )
        return *key_prefix, leaf_of(row)

    source_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda r: r["source"])
    ]
    subtrees = [
        build_merkle_tree(list(map(leaf_of, group)), fanout) for group in source_groups
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    return [
        (row, subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def expected_verification_results(rows: list[dict], modify_row) -> list[tuple]:
    """Return the expected job output when each row is verified after applying ``modify_row``."""
    expected = []
    for row, subroot, root, proof in expected_manifest(rows):
        computed_hash = leaf_of(modify_row(row))
        for left_siblings, right_siblings in proof:
            computed_hash = sha256(left_siblings, computed_hash, right_siblings)
        proof_digest = sha256(
            *(left_siblings + right_siblings for left_siblings, right_siblings in proof)
        )
        manifest_entry = (row["doc_id"], leaf_of(row), subroot, root, proof_digest)
        expected.append((*manifest_entry, computed_hash, computed_hash == root))
    return expected


def with_source_columns(docs_df, source_expr: str):
    conflicting_exprs = [
        f"'x' AS {name}"
        for name in ("tree", "position", "width", "leaf", "proof", "key")
    ]
    leaf_exprs = [f"{source_expr} AS source", "'-' AS lang", "length(text) AS n_chars"]
    return docs_df.selectExpr("*", *leaf_exprs, *conflicting_exprs)


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Return edge-case documents skewed towards one source.

    The other sources have names that sort differently in UTF-8 and UTF-16.
    """
    rows = (
        edge_case_rows()
        + [(n, f"no. {n}") for n in range(100, 133)]
        + [(100, "no. 100")] * 30
    )
    source_expr = "CASE WHEN doc_id >= 100 THEN 'hot' WHEN doc_id BETWEEN 1 AND 5 THEN "
    source_expr += "element_at(array('', 'Z', 'a', '🙂', '￮'), int(doc_id)) END"
    return with_source_columns(create_documents_df(spark, rows), source_expr)


def test_job_fails_verification_only_for_modified_rows(spark, corpus_dir):
    docs_df = read_corpus(spark, corpus_dir)
    # The copy is deliberately corrupted for the test.
    corrupted_df = docs_df.selectExpr(
        "* EXCEPT (lang)", "IF(doc_id % 5 = 0, NULL, lang) AS lang"
    )
    rows = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    expected = expected_verification_results(
        rows, lambda row: row if row["doc_id"] % 5 else row | {"lang": None}
    )
    assert sorted(collect_tuples(jobs.verified_copy(docs_df, corrupted_df))) == sorted(
        expected
    )
    assert {row[0] % 5 for row in expected if not row[-1]} == {0}


def test_manifest_proofs_and_verification_handle_edge_cases(
    spark, odd_docs, tmp_path, as_if_large
):
    write_manifest(odd_docs, str(tmp_path / "manifest"), fanout=4)
    manifest = Manifest.read(spark, str(tmp_path / "manifest"))
    expected = expected_manifest(collect_dicts(odd_docs), fanout=4)
    assert set(collect_tuples(manifest.subroots())) == {
        (row["source"], subroot) for row, subroot, *_ in expected
    }

    # Replace a null text with an empty string, change id 2 to 8, and clear one text with id 6.
    corrupted_df = odd_docs.selectExpr(
        "* EXCEPT (doc_id, text)",
        "IF(doc_id = 2, 8, doc_id) AS doc_id",
        f"IF(doc_id = 1 OR doc_id = 6 AND n_chars = {len(edge_case_rows()[7][1])}, '', text) AS text",
    )
    actual = collect_dicts(manifest.verify(corrupted_df))
    assert Counter(
        (row["doc_id"], row["leaf"], row["subroot"], row["root"])
        + tuple((step["before"], step["after"]) for step in row["proof"])
        for row in actual
    ) == Counter(
        (row["doc_id"], leaf_of(row), *roots, *proof) for row, *roots, proof in expected
    )
    failures = [
        (row["doc_id"], row["folded_root"] is None)
        for row in actual
        if not row["verified"]
    ]
    assert sorted(failures) == [(1, False), (2, True), (6, False)]
    assert sorted(collect_tuples(manifest.unlisted(corrupted_df), "doc_id")) == [
        (1,),
        (6,),
        (8,),
    ]


def test_subset_proofs_verify_against_root_alone(odd_docs, tmp_path):
    manifest = write_manifest(odd_docs, str(tmp_path / "manifest"))
    first_proof_by_leaf = {
        leaf_of(row): proof
        for row, *_, proof in expected_manifest(collect_dicts(odd_docs))[::-1]
    }
    # The language of id 120 is deliberately corrupted for the test.
    subset_df = odd_docs.filter(
        "doc_id IS NULL OR doc_id IN (1, 2, 4, 6, 100, 120, 132)"
    ).selectExpr(
        "* EXCEPT (lang)",
        "IF(doc_id = 120, 'xx', lang) AS lang",
        "'x' AS verified",
        "'x' AS row",
    )
    actual = collect_dicts(verify_proofs(manifest.prove(subset_df), manifest.root))
    assert Counter(map(leaf_of, actual)) == Counter(
        map(leaf_of, collect_dicts(subset_df))
    )
    assert set(actual[0]) == set(subset_df.columns)
    for row in actual:
        steps = row["proof"] and [
            (step["before"], step["after"]) for step in row["proof"]
        ]
        assert steps == first_proof_by_leaf.get(leaf_of(row))
        assert row["verified"] == (row["doc_id"] != 120)


def test_text_containing_leaf_hash_is_not_accepted_as_internal_node(spark):
    # This forgery is synthetic test data. Its proof does hash to the root.
    forged_leaf = sha256("6:forged")
    prefix = f"{len('see ') + 64}:see "
    root = sha256(prefix, forged_leaf)
    rows = [
        (f"see {forged_leaf}", []),
        ("forged", [(prefix, "")]),
        ("forged", [(None, "")]),
    ]
    schema = "text string, proof array<struct<before: string, after: string>>"
    input_df = spark.createDataFrame([*rows, (None, None)], schema)
    verified_df = verify_proofs(input_df, root, ["text"]).filter("verified")
    assert collect_tuples(verified_df, "text") == [(f"see {forged_leaf}",)]
    assert set(collect_tuples(verify_proofs(input_df, None, ["text"]), "verified")) == {
        (False,)
    }


def test_single_leaf_is_root_and_empty_manifest_has_no_root(spark, tmp_path):
    docs_df = with_source_columns(
        create_documents_df(spark, [(None, None)]), "string(NULL)"
    )
    manifest = write_manifest(docs_df, str(tmp_path / "one"))
    leaf = sha256("--1:---")
    assert collect_tuples(manifest.proofs()) == [(None, leaf, leaf, leaf, [])]
    empty_manifest = write_manifest(docs_df.limit(0), str(tmp_path / "none"))
    assert (
        empty_manifest.root is None
        and collect_tuples(empty_manifest.verify(docs_df)) == []
    )
    assert collect_tuples(empty_manifest.prove(docs_df), "proof") == [(None,)]
    with pytest.raises(ValueError, match="at least two"):
        write_manifest(docs_df, str(tmp_path / "never"), fanout=1)
