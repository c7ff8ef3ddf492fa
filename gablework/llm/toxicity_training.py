"""Train a toxicity model from document-level labels (weak supervision).

Word-level labels are inferred first. A word is considered offensive if it occurs mostly in toxic
documents and the association is statistically significant. Rare words are pooled by prefix. Toxic
documents with no offensive word are mined for offensive bigrams. Occurrences of these words and
bigrams in toxic documents are labelled positive, and all other words negative. After the tagger is
fitted, the labels are re-estimated from its marginals, conditioned on each toxic document having at
least one span. All collected or broadcast data is derived from the bounded sample.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from gablework.functions.text import literals
from gablework.llm.arrays import (
    blocks,
    lookup_sorted,
    splitmix64,
    sizes_to_offsets,
    sizes_to_parent_indices,
    positions,
    find_run_starts,
)
from gablework.llm.chain_crf import PREFIX_LENGTHS, extract_word_features
from gablework.llm.corpus import select_id_and_text
from gablework.llm.crf_training import fit_chain_crf
from gablework.llm.shingles import shingle_hashes
from gablework.llm.toxicity import ToxicityModel
from gablework.llm.words import Words
from gablework.operators.frames import aggregate_by, union_all
from gablework.sources.scratch import materialize, releasing_shuffles, scratch_scope

# Maximum number of toxic and clean documents in the training sample.
MAX_TOXIC, MAX_CLEAN = 4_000, 12_000
# A word is offensive only if at least this fraction of the sampled documents containing it is toxic.
MIN_PRECISION = 0.7

_SKETCH_SIZE, _SKETCH_WIDTH = 4, 5

Tagger = Callable[[Words], np.ndarray]


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_toxic: int = MAX_TOXIC,
    max_clean: int = MAX_CLEAN,
) -> ToxicityModel:
    """Train a model on up to ``max_toxic`` toxic and ``max_clean`` clean documents, sampled by id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null labels and ids are ignored, and an id with
    conflicting labels is toxic. The sample is deduplicated, and the tagger is fitted on every word
    of each document. No offensive words are learned unless both classes are present.
    """
    with releasing_shuffles(docs.sparkSession), scratch_scope(docs.sparkSession):
        sample = _deduplicate_sample(
            _sample_labelled_docs(docs, labels, {True: max_toxic, False: max_clean})
        )
        initial_tags = _tag_toxic_documents(sample, _build_lexicon_tagger(sample))
        tagger = fit_chain_crf(sample.join(broadcast(initial_tags), "doc_id", "left"))
        revised_tags = _tag_toxic_documents(
            sample, lambda words: tagger.marginals(words, given_a_span=True) > 0.5
        )
        if not revised_tags.exceptAll(initial_tags).isEmpty():
            tagger = fit_chain_crf(
                sample.join(broadcast(revised_tags), "doc_id", "left")
            )
        return ToxicityModel(tagger).calibrated(sample)


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, limits: dict[bool, int]
) -> DataFrame:
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    doc_labels = aggregate_by(
        valid_labels, ["bigint(doc_id) AS doc_id"], "max(int(toxic)) > 0 AS toxic"
    )
    class_counts = dict(doc_labels.groupBy("toxic").count().collect())
    sampled_labels = union_all(
        doc_labels.filter(f"toxic = {is_toxic}")
        .selectExpr(
            "*", f"pmod(xxhash64(doc_id), {class_counts.get(is_toxic, 1)}) AS draw"
        )
        .filter(f"draw < {2 * limit}")
        .orderBy("draw", "doc_id")
        .limit(limit)
        for is_toxic, limit in limits.items()
    )
    sample = select_id_and_text(docs).join(broadcast(sampled_labels), "doc_id")
    return materialize(aggregate_by(sample, ["doc_id", "toxic"], "max(text) AS text"))


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Drop near-duplicates, since copies of a toxic text would make its rare words look offensive.

    A document is kept if it has the lowest id in its class for most of its bottom-k shingle hashes.
    """

    def compute_sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            hashes, sizes = shingle_hashes(block["text"], _SKETCH_WIDTH)
            sketch_sizes = sizes.clip(max=_SKETCH_SIZE)
            min_hashes = hashes[
                positions(sizes_to_offsets(sizes)[:-1], sketch_sizes)
            ].view(np.int64)
            doc_rows = block.select(["doc_id", "toxic"]).take(
                sizes_to_parent_indices(sketch_sizes)
            )
            yield doc_rows.append_column("hash", pa.array(min_hashes))

    sketches = materialize(
        sample.mapInArrow(compute_sketches, "doc_id bigint, toxic boolean, hash bigint")
    )
    first_docs = broadcast(
        aggregate_by(sketches, ["hash", "toxic"], "min(doc_id) AS first_doc")
    )
    share_expr = "avg(int(doc_id = first_doc)) AS share"
    shares_df = aggregate_by(
        sketches.join(first_docs, ["hash", "toxic"]), ["doc_id"], share_expr
    )
    return sample.join(
        broadcast(materialize(shares_df.filter("share > 0.5"))), "doc_id", "left_semi"
    )


def _tag_toxic_documents(sample: DataFrame, tagger: Tagger) -> DataFrame:
    """Return the indices of the ``tagged`` words in each toxic document."""

    def find_tagged_indices(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            idx_in_block = np.flatnonzero(tagger(words := Words.of(block["text"])))
            bounds = np.searchsorted(idx_in_block, words.offsets)
            idx_in_doc = idx_in_block - np.repeat(words.offsets[:-1], np.diff(bounds))
            tagged = pa.ListArray.from_arrays(bounds, idx_in_doc)
            yield pa.record_batch({"doc_id": block["doc_id"], "tagged": tagged})

    tags = sample.filter("toxic").mapInArrow(
        find_tagged_indices, "doc_id bigint, tagged array<bigint>"
    )
    return materialize(tags)


def _build_lexicon_tagger(sample: DataFrame) -> Tagger:
    def emit_distinct_words(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = Words.of(block["text"])
            doc_word_keys = np.sort(
                sizes_to_parent_indices(np.diff(words.offsets)) << 32
                | words.forms.indices.to_numpy()
            )
            doc_idx, form_idx = np.divmod(
                doc_word_keys[find_run_starts(doc_word_keys)], 2**32
            )
            doc_rows = block.select(["doc_id", "toxic"]).take(doc_idx)
            yield doc_rows.append_column("word", words.forms.dictionary.take(form_idx))

    word_stats = materialize(
        aggregate_by(
            sample.mapInArrow(
                emit_distinct_words, "doc_id bigint, toxic boolean, word string"
            ),
            ["word"],
            "count_if(toxic) AS toxic",
            "count_if(NOT toxic) AS clean",
            "min(doc_id) AS first_doc",
            "max(doc_id) AS last_doc",
        )
    )
    n_words, n_toxic, n_clean = word_stats.selectExpr(
        "count(*)", "sum(toxic)", "sum(clean)"
    ).collect()[0]
    lexicon, bigrams = pa.array([], pa.string()), np.empty(0, np.int64)
    if n_toxic and n_clean:
        base_rate = n_toxic / (n_toxic + n_clean)
        lexicon = _mine_offensive_words(
            word_stats, _is_offensive(base_rate, n_tried=n_words)
        )
        bigrams = _mine_offensive_bigrams(
            sample, lexicon, _is_offensive(base_rate, n_tried=n_toxic + n_clean)
        )

    def tag_words(words: Words) -> np.ndarray:
        is_bigram_start = _isin_sorted(bigrams, _bigram_hashes(words))
        return (
            _is_in_lexicon(lexicon, words)
            | is_bigram_start
            | np.roll(is_bigram_start, 1)
        )

    return tag_words


def _is_offensive(base_rate: float, n_tried: int) -> str:
    """Build a SQL predicate that requires ``MIN_PRECISION`` and statistical significance.

    The log-likelihood ratio against the sample's toxic ``base_rate`` must exceed ``log(n_tried)``,
    which corrects for multiple testing.
    """
    log_likelihood_ratio = " + ".join(
        f"coalesce({count_col} * ln({count_col} / (toxic + clean) / {prior}D), 0)"
        for count_col, prior in (("toxic", base_rate), ("clean", 1 - base_rate))
    )
    return f"toxic >= {MIN_PRECISION} * (toxic + clean) AND {log_likelihood_ratio} > {math.log(n_tried)}D"


def _mine_offensive_words(word_stats: DataFrame, is_offensive: str) -> pa.Array:
    lexicon = []
    for group_key in ("word", *(f"left(word, {length})" for length in PREFIX_LENGTHS)):
        group_stats = aggregate_by(
            word_stats,
            [f"{group_key} AS family"],
            "sum(toxic) AS toxic",
            "sum(clean) AS clean",
            "min(first_doc) AS first_doc",
            "max(last_doc) AS last_doc",
            "collect_list(word) FILTER (WHERE toxic > 0) AS members",
        )
        offensive_groups = group_stats.filter(
            f"{is_offensive} AND first_doc < last_doc"
        ).collect()
        lexicon += [word for row in offensive_groups for word in row.members]
        matched_keys = literals(["", *(row.family for row in offensive_groups)])
        word_stats = word_stats.filter(f"{group_key} NOT IN ({matched_keys})")
    return pa.array(lexicon, pa.string())


def _mine_offensive_bigrams(
    sample: DataFrame, lexicon: pa.Array, is_offensive: str
) -> np.ndarray:
    """Return hashes of offensive bigrams that recur across toxic documents with no lexicon match."""

    def select_bigrams(
        docs: DataFrame, mask_fn: Callable, condition: str
    ) -> np.ndarray:
        def emit_bigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches):
                words = Words.of(block["text"])
                bigrams = _bigram_hashes(words)
                doc_idx = sizes_to_parent_indices(np.diff(words.offsets))
                mask = mask_fn(words, bigrams, doc_idx) & (bigrams != 0)
                doc_idx, bigrams = np.unique(
                    np.stack([doc_idx[mask], bigrams[mask]]), axis=1
                )
                yield pa.record_batch(
                    {"pair": bigrams.copy(), "is_toxic": block["toxic"].take(doc_idx)}
                )

        count_exprs = ["count_if(is_toxic) AS toxic", "count_if(NOT is_toxic) AS clean"]
        counts = aggregate_by(
            docs.mapInArrow(emit_bigrams, "pair bigint, is_toxic boolean"),
            ["pair"],
            *count_exprs,
        )
        return np.sort(counts.filter(condition).toArrow()["pair"].to_numpy())

    def is_in_unmatched_doc(
        words: Words, _: np.ndarray, doc_idx: np.ndarray
    ) -> np.ndarray:
        return ~np.isin(doc_idx, doc_idx[_is_in_lexicon(lexicon, words)])

    candidates = select_bigrams(
        sample.filter("toxic"), is_in_unmatched_doc, "toxic > 1"
    )
    if not len(candidates):
        return candidates
    return select_bigrams(
        sample, lambda _, bigrams, __: _isin_sorted(candidates, bigrams), is_offensive
    )


def _is_in_lexicon(lexicon: pa.Array, words: Words) -> np.ndarray:
    return np.array(pc.is_in(words.forms.dictionary, lexicon))[
        words.forms.indices.to_numpy()
    ]


def _isin_sorted(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    return lookup_sorted(keys, np.ones(len(keys), bool), values)


def _bigram_hashes(words: Words) -> np.ndarray:
    """Return the hash of the bigram starting at each word, or 0 for the last word of a text."""
    word_hashes = extract_word_features(words.forms.dictionary)[
        0, words.forms.indices.to_numpy()
    ]
    bigrams = splitmix64(word_hashes) ^ np.roll(word_hashes, -1)
    bigrams[words.offsets[words.offsets > 0] - 1] = 0
    return bigrams.view(np.int64)
