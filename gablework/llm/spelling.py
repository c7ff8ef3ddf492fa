"""Group the spelling variants in a corpus under their most frequent forms.

Word pairs at edit distance 1 are those accepted by composing the vocabulary's minimal acceptor, a
one-edit transducer and the same acceptor again. The acceptor for a web-scale corpus does not fit
on one machine, so the composition is partitioned by initial state.

Two such words first differ within some window of positions and match outside it. A partition is
keyed by that window and the surrounding prefix and suffix: its initial state is the one reached by
the shared prefix, and its paths end at the shared suffix. Words start in the partitions for their
two halves, and oversized partitions are bisected until they are small enough. Each task builds the
minimal acceptor for its own initial states, composes it, and enumerates the matching pairs.
Every pair is found exactly once, without pairwise word comparisons.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gablework.functions.text import literal
from gablework.llm.arrays import release_memory, find_run_starts
from gablework.llm.automata import Acceptor, find_one_edit_pairs
from gablework.llm.corpus import select_id_and_text
from gablework.operators.frames import aggregate_by, union_all
from gablework.operators.matching import split_by_match
from gablework.operators.skew import lookup_join
from gablework.sources.scratch import materialize, materialize_and_cleanup

LATIN_WORD_PATTERN = "[A-Za-zÀ-ÿ]+"
# Maximum words in a partition before it is bisected, and approximate words per task batch.
PARTITION_WORDS, BATCH_WORDS = 5_000, 20_000
# Wider windows shared by several words are also bisected, since a task runs one step per position.
MAX_WINDOW_WIDTH = 256

_PAIR_SCHEMA = "word string, n bigint, other string, other_n bigint"


def extract_word_occurrences(
    docs: DataFrame, pattern: str = LATIN_WORD_PATTERN
) -> DataFrame:
    """Return ``doc_id`` and the ASCII-lowercased ``word`` for every match in each full text.

    Null or empty text yields no rows. Null ids and duplicate rows are processed like any other row.
    """
    matches_expr = f"explode(regexp_extract_all(text, {literal(pattern)}, 0)) AS run"
    translate_expr = f"translate(run, '{ascii_uppercase}', '{ascii_lowercase}')"
    lowercase_expr = (
        f"IF(octet_length(run) = length(run), lower(run), {translate_expr}) AS word"
    )
    return (
        select_id_and_text(docs)
        .selectExpr("doc_id", matches_expr)
        .selectExpr("doc_id", lowercase_expr)
    )


def group_variants(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3, dominance: int = 2
) -> DataFrame:
    """Map each ``word`` that meets ``min_length`` and ``min_count`` to its canonical spelling.

    ``occurrences`` has one row per occurrence of a ``word``; nulls and other columns are ignored.
    Words of any length are neighbors if they differ by one inserted, deleted or substituted code
    point. A word's form is its most frequent neighbor (ties go to the first in code-point order) if
    that neighbor is at least ``dominance`` times as frequent, and null otherwise. Its root is the
    end of the chain of forms. Returns the columns ``word``, ``form``, ``root``, ``n``, ``n_near``
    (neighbor count) and ``form_n``. Empty input returns an empty DataFrame.
    """
    if dominance <= 1:
        raise ValueError(
            f"With a dominance of {dominance}, two words could be each other's form."
        )

    def build_groups() -> DataFrame:
        counts = aggregate_by(occurrences, ["word"], "count(*) AS n")
        # Check length and count together, so the length filter isn't pushed down to every occurrence.
        is_eligible = f"IF(length(word) >= {min_length:d}, n >= {min_count:d}, false)"
        vocabulary = materialize(counts.filter(is_eligible))
        symmetric_pairs = (
            "stack(2, word, other, other_n, other, word, n) AS (word, near, near_n)"
        )
        forms_df = aggregate_by(
            union_all(
                [
                    vocabulary,
                    find_similar_word_pairs(vocabulary).selectExpr(symmetric_pairs),
                ]
            ),
            ["word"],
            "max(n) AS n",
            "count(near) AS n_near",
            "max(near_n) AS best_n",
            "min(struct(-near_n, near)) FILTER (WHERE near IS NOT NULL) AS best",
        ).selectExpr(
            "word",
            f"IF(best_n >= {dominance} * n, best.near, NULL) AS form",
            "n",
            "n_near",
            "IF(form IS NULL, NULL, best_n) AS form_n",
        )
        forms_df = materialize(forms_df)
        return forms_df.join(_resolve_roots(forms_df), "word", "left").selectExpr(
            "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
        )

    return materialize_and_cleanup(occurrences.sparkSession, build_groups)


def find_similar_word_pairs(vocabulary: DataFrame) -> DataFrame:
    """Return each pair at edit distance 1 once, as ``word``, ``n``, ``other`` and ``other_n``.

    ``vocabulary`` must hold distinct words without NUL characters, and their counts ``n``.
    """

    def enumerate_pairs(entries: pa.Table) -> pa.Table:
        left, right = _match_partition_pairs(entries)
        release_memory()
        columns = [left["word"], left["n"], right["word"], right["n"]]
        return pa.table(columns, ["word", "n", "other", "other_n"])

    entries, n_entries = _assign_partitions(vocabulary)
    batch_expr = f"pmod(partition_hash, {n_entries // BATCH_WORDS + 1}) AS batch"
    batched_df = entries.selectExpr(
        batch_expr, "partition", "is_longer", "middle", "word", "n"
    )
    return batched_df.groupBy("batch").applyInArrow(enumerate_pairs, _PAIR_SCHEMA)


def _assign_partitions(vocabulary: DataFrame) -> tuple[DataFrame, int]:
    """Return one row per word and candidate ``partition``, and an upper bound on the row count.

    Each word gets an end marker and is entered at its own ``size`` and, as the longer word of a
    pair, at one less. ``middle`` is the substring in the window, plus one symbol if ``is_longer``.
    """
    pending_df = vocabulary.selectExpr(
        "word", "n", "explode(array(0, 1)) AS is_longer"
    ).selectExpr(
        "*", "length(word) + 1 - is_longer AS size", "0 AS start", "size AS stop"
    )
    assigned_dfs = []
    n_entries = 0
    n_pending = 2 * vocabulary.count()
    while not assigned_dfs or n_pending:
        bisected_df = _bisect_partitions(pending_df)
        sizes = aggregate_by(
            bisected_df,
            ["partition_hash"],
            "count(*) AS n",
            "max(stop - start) AS width",
        )
        is_oversized = (
            f"width > 1 AND n > IF(width > {MAX_WINDOW_WIDTH}, 1, {PARTITION_WORDS})"
        )
        oversized_df = materialize(sizes.filter(is_oversized))
        n_entries += 2 * n_pending
        if n_pending := oversized_df.selectExpr("sum(n)").collect()[0][0]:
            pending_df, bisected_df = split_by_match(
                bisected_df, oversized_df, ["partition_hash"]
            )
            pending_df = materialize(pending_df)
        assigned_dfs.append(bisected_df)
    return union_all(assigned_dfs), n_entries


def _bisect_partitions(entries: DataFrame) -> DataFrame:
    midpoint = "int((start + stop) DIV 2)"
    terminated_word = "concat(word, chr(0))"
    windows_expr = f"stack(2, start, {midpoint}, {midpoint}, stop) AS (start, stop)"
    prefix_and_suffix = f"left({terminated_word}, start), substring({terminated_word}, stop + is_longer + 1)"
    bisected_df = entries.selectExpr(
        "word", "n", "is_longer", "size", windows_expr
    ).filter("start < stop")
    return bisected_df.selectExpr(
        "*",
        f"concat(size, ' ', start, ' ', {prefix_and_suffix}) AS partition",
        "xxhash64(partition) AS partition_hash",
        f"substring({terminated_word}, start + 1, stop + is_longer - start) AS middle",
    )


def _match_partition_pairs(entries: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Match each partition's shorter ``middle`` values against each other and the longer ones."""
    partition_ids = (
        entries["partition"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    entries = entries.append_column(
        "list", [2 * partition_ids + entries["is_longer"].to_numpy()]
    )
    entries = entries.filter(np.bincount(partition_ids)[partition_ids] > 1)
    if not len(entries):
        return entries, entries
    entries = entries.sort_by([("list", "ascending"), ("middle", "ascending")])
    code_points = np.frombuffer(
        "".join(entries["middle"].to_pylist()).encode("utf-32-le"), "<u4"
    )
    _, symbols = np.unique(code_points, return_inverse=True)
    starts = find_run_starts(entries["list"].to_numpy())
    acceptor = Acceptor.of(
        symbols, pc.utf8_length(entries["middle"]).to_numpy(), starts
    )

    list_ids = entries["list"].to_numpy()[starts]
    shorter = np.flatnonzero(list_ids % 2 == 0)
    with_longer = shorter[
        list_ids.take(shorter + 1, mode="clip") == list_ids[shorter] + 1
    ]
    left = np.append(shorter, with_longer)
    right = np.append(shorter, with_longer + 1)
    pair_idx, left_offsets, right_offsets = find_one_edit_pairs(
        acceptor, *acceptor.initial[np.stack([left, right])]
    )
    left = starts[left[pair_idx]] + left_offsets
    right = starts[right[pair_idx]] + right_offsets
    return entries.take(left), entries.take(right)


def _resolve_roots(forms_df: DataFrame) -> DataFrame:
    """Find the ``root`` of each word with a form by pointer jumping, doubling the hops each pass."""
    pointers = forms_df.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_hops = pointers.selectExpr("word AS root", "root AS further")
        joined_df = materialize(lookup_join(pointers, next_hops, ["root"], "left"))
        if joined_df.filter("further IS NOT NULL").isEmpty():
            return pointers
        pointers = joined_df.selectExpr("word", "coalesce(further, root) AS root")
