"""Build a test database by masking PII such as names, contact details and addresses.

The distinct collation keys of a column are numbered in a seeded order, and each number maps to one
synthetic value. This preserves existing duplicates and avoids collisions at any table size. The
mapping is temporary, so the masked store contains no link back to the original values.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gablework.functions import invented
from gablework.functions.draws import DEFAULT_SEED, SeededRandom
from gablework.functions.text import collation_key, literal
from gablework.operators.frames import union_all
from gablework.operators.numbering import number_rows
from gablework.operators.skew import lookup_join
from gablework.plans.seeding.generators import PHONE_PREFIX, select_table_columns
from gablework.schema import TABLES, TableSpec
from gablework.session import map_concurrently
from gablework.sources.scratch import scratch_scope
from gablework.sources.store import Store

# Reserved domains with no common part, so no original value can be a substring of all three.
_EMAIL_DOMAINS = ("example.com", "mail.test", "post.invalid")
# Multipliers coprime to 10, so each is a bijection on 12-digit numbers (modulo 10**12).
_PHONE_FACTORS = (618_033_988_749, 414_213_562_373, 732_050_807_569)
# Fallbacks for filler text that happens to contain the original value. They share no long substring.
_FALLBACK_TEXTS = ("Warm sauna faces the park.", "Calm attic adjoins a quiet lane.")


def _phone_number_expr(draws: SeededRandom, form: int) -> str:
    digits_expr = (
        f"bigint(CAST(serial AS DECIMAL(20)) * {_PHONE_FACTORS[form]} % {10**12})"
    )
    return f"concat('{PHONE_PREFIX}{5 + form}', lpad(string({digits_expr}), 12, '0'))"


# Per-column builders for the three candidate masks of a ``serial``. The first candidate is preferred.
_NUMBERED_MASKS: dict[str, Callable[[SeededRandom, int], str]] = {
    "username": lambda draws, _: f"concat({invented.username(draws)}, '_', serial)",
    "email": lambda draws, form: (
        f"concat(lower({invented.username(draws)}), '.', serial, '@{_EMAIL_DOMAINS[form]}')"
    ),
    "address": lambda draws, _: invented.random_street_address(draws, number="serial"),
    "phone_number": _phone_number_expr,
}
_FILLER_MASKS: dict[str, Callable[[SeededRandom], str]] = {
    "password_hash": invented.password_hash,
    "description": lambda draws: invented.random_sentences(draws, 3),
    "message": lambda draws: invented.random_sentences(draws, 2),
}


def mask_store(source: Store, target: Store, seed: int = DEFAULT_SEED) -> None:
    """Copy all rows, replacing PII with synthetic values. Null and blank values are preserved.

    A masked value never equals its original, nor contains an original of eight or more characters.
    """

    def build_mask_lookup(column: str) -> DataFrame:
        source_dfs = [source.read(spec) for spec in TABLES if column in spec.names]
        keys_df = union_all(
            df.selectExpr(f"{collation_key(column)} AS folded") for df in source_dfs
        )
        order_by = [
            SeededRandom(seed, f"mask {column}", "folded").bits("order"),
            "folded",
        ]
        numbered_df = number_rows(
            keys_df.filter("folded <> ''").distinct(), order_by, "serial"
        )
        rngs = [
            SeededRandom(seed, f"mask {column} {form}", "serial") for form in range(3)
        ]
        candidate_exprs = [
            _NUMBERED_MASKS[column](rng, form) for form, rng in enumerate(rngs)
        ]
        return numbered_df.selectExpr(
            "folded",
            f"{_first_safe_mask_expr(candidate_exprs, 'folded')} AS new_{column}",
        )

    def mask_table(spec: TableSpec) -> None:
        df = source_df = source.read(spec)
        for column in _get_masked_columns(spec):
            key_expr = f"{collation_key(column)} AS folded"
            df = df.selectExpr("*", key_expr)
            if column in _NUMBERED_MASKS:
                df = lookup_join(
                    df,
                    mask_lookups[column],
                    ["folded"],
                    "left",
                    source_df.selectExpr(key_expr),
                )
            else:
                filler_expr = _FILLER_MASKS[column](
                    SeededRandom(seed, f"mask {column}", spec.key)
                )
                mask_expr = _first_safe_mask_expr(
                    [filler_expr, *map(literal, _FALLBACK_TEXTS)], "folded"
                )
                df = df.selectExpr(
                    "*", f"IF(folded <> '', {mask_expr}, NULL) AS new_{column}"
                )
            df = select_table_columns(
                df, spec, **{column: f"coalesce(new_{column}, {column})"}
            )
        target.table(spec).replace(df)

    with scratch_scope(source.spark):
        mask_lookups = dict(
            zip(
                _NUMBERED_MASKS,
                map_concurrently(source.spark, build_mask_lookup, _NUMBERED_MASKS),
            )
        )
        map_concurrently(source.spark, mask_table, TABLES)


def mask_database(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a store with PII and free-text columns masked, and return every masked value."""
    target = Store.for_output(spark, output)
    mask_store(Store(spark, data_dir), target, seed)

    def read_masked_values(spec: TableSpec) -> DataFrame:
        map_entries = ", ".join(
            f"'{column}', {column}" for column in _get_masked_columns(spec)
        )
        return target.read(spec).selectExpr(
            f"'{spec.name}' AS table_name",
            f"{spec.key} AS row_id",
            f"explode(map({map_entries})) AS (column_name, masked_value)",
        )

    return union_all(
        read_masked_values(spec) for spec in TABLES if _get_masked_columns(spec)
    )


def _get_masked_columns(spec: TableSpec) -> list[str]:
    """Return the columns to mask, with long text first so it is replaced before any join."""
    return [
        column for column in (*_FILLER_MASKS, *_NUMBERED_MASKS) if column in spec.names
    ]


def _first_safe_mask_expr(candidate_exprs: Sequence[str], original: str) -> str:
    """Build SQL for the first ASCII candidate that does not leak the collation key ``original``."""
    leak_condition = f"IF(length({original}) < 8, upper(v) = {original}, contains(upper(v), {original}))"
    mask_expr = f"get(filter(array({', '.join(candidate_exprs)}), v -> NOT {leak_condition}), 0)"
    return f"coalesce({mask_expr}, raise_error('No replacement hides a value; try another seed.'))"
