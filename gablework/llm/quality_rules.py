"""Rule-based text quality filtering, compiled into a single projection of built-in functions.

No shuffle or UDF is needed: the rules compile to one expression over ``text`` that counts words,
symbols, stop words and lines once, then checks the ratios against their thresholds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from gablework.functions.text import literal, literals
from gablework.llm.corpus import TEXT_OR_EMPTY, WHITE_SPACE

# The most common function words in each language that the default rules target.
STOP_WORDS = {
    "en": "a and are as at be by for from have in is it of on that the this to was with",
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une",
    "es": "al con de del el en es la las los no para por que se su un una y",
}
# Markup and decorative characters that are rare in prose.
SYMBOLS = "#*$%&|<>"

_ALL_STOP_WORDS = tuple(
    sorted({word for words in STOP_WORDS.values() for word in words.split()})
)


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on the metric ``measure``, or on its ratio to the metric ``per``."""

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None


RULES = (
    QualityRule("too_short", "n_words", at_least=50),
    QualityRule("repeated_words", "n_repeat_words", per="n_words", at_most=0.5),
    QualityRule("word_length", "word_chars", per="n_words", at_least=2, at_most=12),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.1),
    QualityRule("exclamations", "n_exclamations", per="n_words", at_most=0.3),
    QualityRule("capitals", "n_capitals", per="word_chars", at_most=0.5),
    QualityRule("stop_words", "n_stop_words", per="n_words", at_least=0.02),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    QualityRule("short_lines", "n_words", per="n_lines", at_least=3),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = _ALL_STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, all metrics, the ``failed_rules`` names and a ``kept`` flag for each row.

    Words are whitespace-delimited, and ``word_chars`` is their total length. ``n_lines`` counts
    non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by a trigram that occurs more than once.

    Each row is evaluated in full and independently, so null ids, duplicates and empty input pass
    through. All metrics are 0 for null or empty text. Bounds are inclusive, and a 0/0 ratio passes.
    """
    assessed = docs.selectExpr(
        "doc_id", f"{_verdict_expr(rules, stop_words)} AS verdict"
    )
    return assessed.select(
        "doc_id", "verdict.measures.*", "verdict.failed_rules", "verdict.kept"
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = _ALL_STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving all input columns."""
    # Without ``coalesce``, the optimizer adds a null check that computes all metrics a second time.
    return docs.filter(f"coalesce({_verdict_expr(rules, stop_words)}.kept, false)")


def _let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in ``body``, so it is evaluated once despite optimizer rewrites."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _verdict_expr(rules: Sequence[QualityRule], stop_words: Sequence[str]) -> str:
    rule_exprs = [
        f"IF({_violation_expr(rule)}, {literal(rule.name)}, NULL)" for rule in rules
    ]
    failed_rules_expr = (
        f"array_compact(array({', '.join([*rule_exprs, 'string(NULL)'])}))"
    )
    result_expr = "named_struct('measures', measures, 'failed_rules', failed, 'kept', size(failed) = 0)"
    return _let(
        "measures",
        _measures_expr(stop_words),
        _let("failed", failed_rules_expr, result_expr),
    )


def _violation_expr(rule: QualityRule) -> str:
    """Build the violation predicate with integer math to avoid rounding and division by zero."""
    per_expr = f"measures.{rule.per}" if rule.per else "1"
    conditions = ["false"]
    for operator, bound in (("<", rule.at_least), (">", rule.at_most)):
        if bound is not None:
            numerator, denominator = (
                Fraction(bound).limit_denominator(10**6).as_integer_ratio()
            )
            conditions.append(
                f"{denominator} * measures.{rule.measure} {operator} {numerator} * {per_expr}"
            )
    return " OR ".join(conditions)


def _measures_expr(stop_words: Sequence[str]) -> str:
    word_pattern = literal(f"[^{WHITE_SPACE}]+")
    metric_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": f"regexp_count({TEXT_OR_EMPTY}, {literal(f'[{SYMBOLS}]')})",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _repeated_word_count_expr(),
        "n_lines": "size(lines)",
        "n_stop_words": f"size(filter(words, w -> lower(w) IN ({literals(['', *stop_words])})))",
        "n_capitals": f"regexp_count({TEXT_OR_EMPTY}, {literal(r'\p{Lu}')})",
        "n_exclamations": f"octet_length({TEXT_OR_EMPTY}) - octet_length(replace({TEXT_OR_EMPTY}, '!'))",
    }
    fields = ", ".join(
        f"'{name}', bigint({expr})" for name, expr in metric_exprs.items()
    )
    lines_expr = (
        rf"filter(split({TEXT_OR_EMPTY}, '\n'), line -> line RLIKE {word_pattern})"
    )
    words_expr = f"regexp_extract_all({TEXT_OR_EMPTY}, {word_pattern}, 0)"
    return _let(
        "words", words_expr, _let("lines", lines_expr, f"named_struct({fields})")
    )


def _repeated_word_count_expr() -> str:
    """Build an expression that counts the words covered by repeated trigrams.

    Duplicates are found by sorting, which scales to long texts. Trigrams are first sorted as
    integers, with the hash in the high bits and the position in the low bits. Only those that share
    a hash are then sorted and compared as strings.
    """
    sorted_keys_expr = """
        sort_array(transform(
            slice(words, 1, greatest(size(words) - 2, 0)),
            (w, i) -> shiftleft(bigint(hash(w, words[i + 1], words[i + 2])), 32) + i))"""
    candidates_expr = f"""
        transform(
            filter(keys, (k, i) -> shiftright(k, 32)
                IN (shiftright(get(keys, i - 1), 32), shiftright(get(keys, i + 1), 32))),
            k -> int(k & {2**31 - 1}))"""
    trigrams_expr = f"""
        sort_array(transform(
            {_let("keys", sorted_keys_expr, candidates_expr)},
            i -> struct(concat_ws(' ', words[i], words[i + 1], words[i + 2]) AS run, i AS at)))"""
    count_expr = """
        size(array_distinct(flatten(transform(
            filter(windows, (w, i) -> w.run IN (get(windows, i - 1).run, get(windows, i + 1).run)),
            w -> array(w.at, w.at + 1, w.at + 2)))))"""
    return _let("windows", trigrams_expr, count_expr)
