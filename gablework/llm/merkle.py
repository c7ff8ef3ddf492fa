"""Merkle manifests: a single root hash for a dataset and a short inclusion proof for each row.

Each source has a tree over its rows, and a top-level tree combines the sources' subroots. Each
level is built by pivoting on the child slot: conditional aggregates put a parent's children in one
column per slot. Hashing those columns gives the parent, and excluding a child's own column gives
its siblings. Group size is bounded by the fanout, so neither a very large source nor a very large
number of sources overloads a task.

Digests are lowercase hex SHA-256 strings and are hashed in that form. Text is never shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gablework.functions.text import literal
from gablework.operators.frames import aggregate_by, union_all
from gablework.operators.matching import semi_join
from gablework.operators.numbering import number_rows
from gablework.operators.skew import lookup_join
from gablework.sources import files
from gablework.sources.scratch import materialize, releasing_shuffles, scratch_scope

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

# Each node stores its tree id, its position within its level, and that level's node count.
_NODE_SCHEMA = "tree bigint, position bigint, width bigint, digest string"
_EMPTY_PROOF = "CAST(array() AS array<struct<before: string, after: string>>)"
_DIGESTS_PATTERN = literal(r"\A(?:[0-9a-f]{64})*+\z")


@dataclass(frozen=True)
class Manifest:
    """A Merkle manifest stored in the directory ``path``. ``root`` is None for an empty dataset.

    ``levels`` maps "leaves" and "sources" to the number of tree levels above each.
    """

    spark: SparkSession
    path: str
    root: str | None
    fanout: int
    columns: Sequence[str]
    levels: dict[str, int]

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Manifest:
        return cls(
            spark, path, **json.loads(files.read_text(spark, f"{path}/manifest.json"))
        )

    def subroots(self) -> DataFrame:
        """Return each ``source`` and its ``subroot``, for finding where two manifests differ."""
        return self._bottom("sources").selectExpr("source", "digest AS subroot")

    def proofs(self) -> DataFrame:
        """Return ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` for each manifest row.

        A proof has one step per level, from the leaf up, holding the sibling digests ``before``
        and ``after`` the node.
        """
        return self._with_proofs(self._bottom("leaves"))

    def prove(self, docs: DataFrame) -> DataFrame:
        """Add a ``proof`` column to a subset of the dataset, for use with ``verify_proofs``.

        All rows and columns are preserved, except that an existing ``proof`` is replaced. Rows not
        in the manifest get a null proof, and duplicates get the proof of the first occurrence. Only
        the ancestors of these rows are shuffled.
        """
        hashed_docs = docs.drop("proof").selectExpr(
            f"{_leaf_hash(self.columns)} AS digest", "struct(*) AS row"
        )
        matched_leaves = semi_join(self._bottom("leaves"), hashed_docs, ["digest"])
        first_leaves = aggregate_by(
            matched_leaves, ["digest"], "min(struct(tree, position, width)) AS place"
        )
        proofs = self._with_proofs(
            materialize(first_leaves.select("digest", "place.*")), is_extract=True
        )
        proofs = materialize(proofs.selectExpr("leaf AS digest", "proof"))
        return lookup_join(hashed_docs, proofs, ["digest"], "left").select(
            "row.*", "proof"
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Return ``proofs`` with ``folded_root`` recomputed from ``docs`` and a ``verified`` flag.

        Each manifest row is checked against an identical row in ``docs``, falling back to the row
        with the same id (null-safe) and the smallest leaf hash. If the id is missing from ``docs``,
        ``folded_root`` is null and ``verified`` is false. See also ``unlisted``.
        """
        input_leaves = materialize(self._leaves_of(docs))
        min_digest_by_id = aggregate_by(
            input_leaves, ["struct(doc_id) AS id"], "min(digest) AS namesake"
        )
        input_digests = input_leaves.selectExpr("digest", "digest AS same").distinct()
        stored_leaves = self._bottom("leaves").selectExpr("*", "struct(doc_id) AS id")
        joined = lookup_join(
            lookup_join(stored_leaves, input_digests, ["digest"], "left"),
            min_digest_by_id,
            ["id"],
            "left",
            stored_leaves,
        )
        joined = joined.selectExpr(
            "* EXCEPT (id, same, namesake)", "coalesce(same, namesake) AS offered"
        )
        return self._with_proofs(joined).selectExpr(
            "* EXCEPT (offered)",
            f"{_root_from_proof('offered')} AS folded_root",
            "folded_root <=> root AS verified",
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``leaf`` for rows added or changed since the manifest was built."""
        input_leaves = materialize(self._leaves_of(docs))
        stored_leaves = self._bottom("leaves")
        unmatched = lookup_join(
            input_leaves, stored_leaves.select("digest").distinct(), ["digest"], "anti"
        )
        return unmatched.selectExpr("doc_id", "digest AS leaf")

    def _leaves_of(self, docs: DataFrame) -> DataFrame:
        return docs.selectExpr(
            "bigint(doc_id) AS doc_id", f"{_leaf_hash(self.columns)} AS digest"
        )

    def _bottom(self, tier: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{tier}/0")

    def _with_proofs(self, leaves: DataFrame, is_extract: bool = False) -> DataFrame:
        root_node = self.spark.range(1).selectExpr(
            "id AS tree",
            f"{self.levels['sources']} AS height",
            f"{_EMPTY_PROOF} AS proof",
        )
        sources = self._descend("sources", self._bottom("sources"), root_node)
        subroots = sources.selectExpr(
            "position AS tree", "height", "digest AS subroot", "proof"
        )
        return self._descend(
            "leaves", leaves, materialize(subroots), is_extract
        ).selectExpr(
            "* EXCEPT (tree, position, width, digest, subroot, proof)",
            "digest AS leaf",
            "subroot",
            f"string({literal(self.root)}) AS root",
            "proof",
        )

    def _descend(
        self, tier: str, leaves: DataFrame, roots: DataFrame, is_extract: bool = False
    ) -> DataFrame:
        """Propagate each root's columns down to its ``leaves``, extending ``proof`` at each level.

        Nodes inherit these columns from their parent, so the longest proofs are shuffled only once
        per parent. With ``is_extract``, each level is pruned on read to ancestors of ``leaves``.
        """
        child_cols = _child_columns(self.fanout)
        inherited_cols = roots.drop("tree", "height").columns

        def siblings_expr(operator: str) -> str:
            slot_expr = f"position % {self.fanout}"
            digest_exprs = (
                f"IF({slot} {operator} {slot_expr}, above.{child_cols[slot]}, '')"
                for slot in child_cols
            )
            return f"concat_ws('', {', '.join(digest_exprs)})"

        step_expr = f"array(named_struct('before', {siblings_expr('<')}, 'after', {siblings_expr('>')}))"
        nodes_with_proofs = None
        tier_path = f"{self.path}/{tier}"
        for height in reversed(range(self.levels[tier] + 1)):
            level = (
                _read_level(self.spark, tier_path, height, self.fanout)
                if height
                else leaves
            )
            if is_extract and height:
                ancestor_keys = [
                    "tree",
                    f"position DIV {self.fanout**height}L AS position",
                ]
                level = semi_join(
                    level, leaves.selectExpr(*ancestor_keys), ["tree", "position"]
                )
            level_roots = roots.filter(f"height = {height}").drop("height")
            parts = [level.filter("width = 1").join(level_roots, "tree")]
            if nodes_with_proofs is not None:
                child_digests_expr = (
                    f"struct({', '.join(child_cols.values())}) AS above"
                )
                parents = nodes_with_proofs.selectExpr(
                    "tree", "position AS parent", child_digests_expr, *inherited_cols
                )
                children = level.selectExpr(
                    "*", f"position DIV {self.fanout} AS parent"
                )
                children = children.join(parents, ["tree", "parent"])
                proof_expr = f"concat({step_expr}, proof) AS proof"
                parts.append(
                    children.selectExpr("* EXCEPT (parent, above, proof)", proof_expr)
                )
            nodes_with_proofs = union_all(parts)
        return nodes_with_proofs


def write_manifest(
    docs: DataFrame, path: str, fanout: int = 3, columns: Sequence[str] = LEAF_COLUMNS
) -> Manifest:
    """Write a manifest for rows with ``doc_id`` and ``source`` to the new directory ``path``.

    A leaf hashes a row's ``columns``, each encoded as its byte length, a colon and its full string
    value, or as a dash if null; other columns are ignored. Leaves are sorted by id and sources in
    binary order, ascending with nulls first. Ties on id are broken by leaf hash, duplicate rows
    each get a leaf, and empty input has no root. On any level with more than one node, every
    ``fanout`` consecutive nodes share a parent, as does a final partial group, even of one node.

    ``manifest.json`` is written last, so a partially written manifest cannot be read.
    """
    if fanout < 2:
        raise ValueError(f"A parent must take at least two children, not {fanout}.")
    spark = docs.sparkSession
    with releasing_shuffles(spark), scratch_scope(spark):
        leaves, trees = _build_leaf_nodes(docs, columns)
        n_trees, max_width = trees.selectExpr(
            "count(*)", "coalesce(max(width), 0)"
        ).collect()[0]
        subroots, n_leaf_levels = _build_levels(
            leaves, f"{path}/leaves", max_width, fanout
        )
        sources = subroots.join(trees.select("tree", "source"), "tree").selectExpr(
            "0L AS tree",
            "tree AS position",
            f"{n_trees}L AS width",
            "digest",
            "source",
            "height",
        )
        roots, n_source_levels = _build_levels(
            sources, f"{path}/sources", n_trees, fanout
        )
    metadata = {
        "root": next((row.digest for row in roots.collect()), None),
        "fanout": fanout,
        "columns": list(columns),
        "levels": {"leaves": n_leaf_levels, "sources": n_source_levels},
    }
    files.write_text(spark, f"{path}/manifest.json", json.dumps(metadata))
    return Manifest(spark, path, **metadata)


def verify_proofs(
    docs: DataFrame, root: str | None, columns: Sequence[str] = LEAF_COLUMNS
) -> DataFrame:
    """Add a ``verified`` column: whether each row's ``proof`` leads to the trusted ``root``.

    Runs in a single scan and needs no manifest. A null proof or root fails verification, and an
    existing ``verified`` column is replaced. Siblings must be complete digests; otherwise a
    manifest row whose text contains another row's leaf hash could be passed off as its parent.
    """
    is_valid_step = f"step -> step.before RLIKE {_DIGESTS_PATTERN} AND step.after RLIKE {_DIGESTS_PATTERN}"
    is_valid_proof = f"forall(proof, {is_valid_step}) AND {_root_from_proof(_leaf_hash(columns))} = {literal(root)}"
    return docs.withColumn("verified", expr(f"coalesce({is_valid_proof}, false)"))


def _root_from_proof(leaf_expr: str) -> str:
    merge_expr = (
        "(node, siblings) -> sha2(concat(siblings.before, node, siblings.after), 256)"
    )
    return f"aggregate(proof, {leaf_expr}, {merge_expr})"


def _leaf_hash(columns: Sequence[str]) -> str:
    values = (f"string(`{name}`)" for name in columns)
    fields = (
        f"coalesce(concat(octet_length({value}), ':', {value}), '-')"
        for value in values
    )
    return f"sha2(concat({', '.join(fields)}), 256)"


def _child_columns(fanout: int) -> dict[int, str]:
    return {slot: f"child_{slot}" for slot in range(fanout)}


def _read_level(
    spark: SparkSession, tier_path: str, height: int, fanout: int
) -> DataFrame:
    child_fields = "".join(
        f", {column} string" for column in _child_columns(fanout).values()
    )
    return spark.read.schema(_NODE_SCHEMA + child_fields).parquet(
        f"{tier_path}/{height}"
    )


def _build_leaf_nodes(
    docs: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the leaf nodes and a table of each ``source`` with its ``tree`` id and ``width``.

    Leaves are numbered in one range-partitioned sort, which spreads large sources across tasks.
    """
    hashed = docs.selectExpr(
        "string(source) AS source",
        "bigint(doc_id) AS doc_id",
        f"{_leaf_hash(columns)} AS digest",
        "monotonically_increasing_id() AS serial",
    )
    numbered = number_rows(materialize(hashed), hashed.columns, "number")
    source_ranges = aggregate_by(
        numbered, ["source"], "min(number) AS first", "count(*) AS width"
    )
    trees = number_rows(materialize(source_ranges), ["first"], "tree", start=0)
    keyed_exprs = ["* EXCEPT (source)", "struct(source) AS key"]
    joined = lookup_join(
        numbered.selectExpr(*keyed_exprs), trees.selectExpr(*keyed_exprs), ["key"]
    )
    leaves = joined.selectExpr(
        "tree", "number - first AS position", "width", "digest", "doc_id"
    )
    return leaves, trees


def _build_levels(
    leaves: DataFrame, tier_path: str, max_width: int, fanout: int
) -> tuple[DataFrame, int]:
    """Write every tree level; return each tree's root with its ``height``, and the max height."""
    child_cols = _child_columns(fanout)
    nodes = leaves
    roots_by_level = []
    pivot_exprs = [
        f"max(IF(position % {fanout} = {slot}, digest, NULL)) AS {child_cols[slot]}"
        for slot in child_cols
    ]
    parent_width_expr = f"(width - 1) DIV {fanout} + 1 AS width"
    parent_keys = ["tree", f"position DIV {fanout} AS position", parent_width_expr]
    digest_expr = (
        f"sha2(concat_ws('', {', '.join(child_cols.values())}), 256) AS digest"
    )
    while True:
        height = len(roots_by_level)
        nodes.write.parquet(f"{tier_path}/{height}")
        level = _read_level(leaves.sparkSession, tier_path, height, fanout)
        roots_by_level.append(
            level.filter("width = 1").selectExpr(
                "tree", "digest", f"{height} AS height"
            )
        )
        if fanout**height >= max_width:
            return union_all(roots_by_level), height
        nodes = aggregate_by(
            level.filter("width > 1"), parent_keys, *pivot_exprs
        ).selectExpr("*", digest_expr)
