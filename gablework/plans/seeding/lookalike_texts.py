"""Generate synthetic text by resampling source sentences.

Each sentence is replaced by a frequency-weighted sample from all sentences of the same shape: equal
byte and character length, the same trailing whitespace, and the same blank or non-blank status.
Sampling therefore covers the whole vocabulary, and a generated text keeps its template's length and
line breaks, so it never needs truncating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from gablework.functions.draws import SeededRandom
from gablework.operators.frames import aggregate_by
from gablework.operators.numbering import add_running_total
from gablework.operators.sizing import fits_broadcast
from gablework.operators.skew import lookup_join, repeat_rows
from gablework.sources.scratch import materialize

_SENTENCE_END = r"'(?<=[.?!]\\s|\\n)'"
_TRAILING_WHITESPACE_EXPR = r"regexp_extract(right(sentence, 1), '\\s', 0)"
_SHAPE_HASH_EXPR = f"xxhash64(octet_length(sentence), length(sentence), {_TRAILING_WHITESPACE_EXPR}, trim(sentence) = '')"
# Approximate number of sampled sentences each task assembles into texts.
_DRAWS_PER_TASK = 500_000


def resample_texts(texts_df: DataFrame, num_copies: int, seed: int) -> DataFrame:
    """Return the id and an array of ``num_copies`` resampled texts for each (unique id, text) row.

    Rows with null text are dropped. Sentence occurrences are indexed, and each sampled index is
    resolved with a range join bucketed by block; a shape has no more blocks than sentences. Samples
    carry only numeric columns until that join, and if the vocabulary can be broadcast, no sentence
    text is shuffled after it either.
    """
    key, text_column = texts_df.columns
    split_expr = (
        f"posexplode(split({text_column}, {_SENTENCE_END})) AS (place, sentence)"
    )
    sentences_df = texts_df.selectExpr(key, split_expr).selectExpr(
        "*", f"{_SHAPE_HASH_EXPR} AS shape"
    )
    vocabulary_df = materialize(
        aggregate_by(sentences_df, ["shape", "sentence"], "count(*) AS uses")
    )
    vocabulary_df = add_running_total(
        vocabulary_df, ["shape", "sentence"], "uses", "stop"
    )
    vocabulary_df = materialize(vocabulary_df.selectExpr("*", "stop - uses AS start"))
    agg_exprs = [
        "min(start) AS first_use",
        "sum(uses) AS all_uses",
        "ceil(avg(uses)) AS width",
    ]
    shapes_df = materialize(aggregate_by(vocabulary_df, ["shape"], *agg_exprs))
    first_block = _block_index_expr("start")
    last_block = _block_index_expr("stop - 1")
    exploded_df = repeat_rows(
        lookup_join(vocabulary_df, shapes_df, ["shape"]),
        f"{last_block} - {first_block} + 1",
        "nth",
    )
    block_expr = f"first_use + {first_block} + nth - 1 AS block"
    blocks_df = materialize(
        exploded_df.selectExpr(block_expr, "start", "stop", "sentence")
    )

    positions_df = sentences_df.drop("sentence")
    if fits_broadcast(blocks_df):
        num_samples = num_copies * (
            shapes_df.selectExpr("sum(all_uses)").collect()[0][0] or 0
        )
        positions_df = positions_df.repartition(num_samples // _DRAWS_PER_TASK + 2, key)
        shapes_df = broadcast(shapes_df)
        blocks_df = broadcast(blocks_df)
    else:
        # Force a sort-merge join: Spark estimates one sample per text and might broadcast them.
        blocks_df = blocks_df.hint("merge")
    occurrence_index = SeededRandom(
        seed, f"lookalike {text_column}", f"{key}, copy, place"
    ).below("use", "all_uses")
    samples_df = (
        lookup_join(positions_df, shapes_df, ["shape"])
        .selectExpr("*", f"explode(sequence(0L, {num_copies - 1})) AS copy")
        .selectExpr("*", f"first_use + {occurrence_index} AS use")
        .selectExpr(
            key,
            "copy",
            "place",
            "use",
            f"first_use + {_block_index_expr('use')} AS block",
        )
    )
    matched_df = lookup_join(samples_df, blocks_df, ["block"]).filter(
        "start <= use AND use < stop"
    )
    sorted_sentences_expr = (
        "sort_array(collect_list(struct(copy, place, sentence))).sentence AS drawn"
    )
    sentences_per_copy = f"int(size(drawn) DIV {num_copies})"
    concat_lambda = f"copy -> array_join(slice(drawn, copy * {sentences_per_copy} + 1, {sentences_per_copy}), '')"
    texts_expr = (
        f"transform(sequence(0, {num_copies - 1}), {concat_lambda}) AS {text_column}"
    )
    return aggregate_by(matched_df, [key], sorted_sentences_expr).selectExpr(
        key, texts_expr
    )


def _block_index_expr(occurrence_index: str) -> str:
    """Return a SQL expression for an occurrence's zero-based block index within its shape."""
    return f"({occurrence_index} - first_use) DIV width"
