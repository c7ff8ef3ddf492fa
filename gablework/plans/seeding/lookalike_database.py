"""Scale a real database up into a valid synthetic test database with similar distributions.

Each source row is the template for ``factor`` new rows, which reference copies of its parents.
This preserves the number of children per parent and the timing between a user's favorites and
inquiries. The more skewed a parent key is, the more of its children reference its first copy, so
hot keys retain their share of the table. Names, contact details and addresses are synthetic, and
free text is resampled from all source sentences.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gablework.functions import invented
from gablework.functions.clock import SECONDS_PER_DAY, add_seconds, time_bucket
from gablework.functions.draws import DEFAULT_SEED, SeededRandom
from gablework.functions.rules import violated_rule_names, build_row_rules
from gablework.operators.frames import aggregate_by, union_all
from gablework.operators.id_set import IdRanks
from gablework.operators.numbering import number_rows, add_group_row_number
from gablework.operators.ranking import first_per_group
from gablework.operators.skew import lookup_join
from gablework.plans.quality.audit import find_violations
from gablework.plans.seeding.generators import (
    image_url,
    phone_number,
    select_table_columns,
)
from gablework.plans.seeding.lookalike_texts import resample_texts
from gablework.schema import (
    FAVORITES,
    IMAGES,
    INQUIRIES,
    DEPENDENCY_LEVELS,
    LISTINGS,
    TABLES,
    USERS,
    TableSpec,
)
from gablework.session import map_concurrently
from gablework.sources.scratch import materialize, scratch_scope
from gablework.sources.store import Store

# Text columns that are resampled, and columns that are generated independently of the template.
_TEXT_COLUMNS = {LISTINGS: "description", IMAGES: "alt_text", INQUIRIES: "message"}
_SYNTHETIC_COLUMNS = ("username", "email", "password_hash", "address", "img_url")
_PARENT_TABLES = {key.parent for spec in TABLES for key in spec.foreign_keys}
# Generated users and listings are backdated by up to this much relative to their templates.
_EARLIER_SECONDS = 3 * SECONDS_PER_DAY


def seed_lookalike_database(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    factor: int = 2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a synthetic database about ``factor`` times as large and return comparison metrics.

    The new store has no ``violations``: invalid rows aren't used as templates, and orphans are
    reassigned to an existing parent, or dropped where that could violate a unique key.
    """
    source = Store(spark, data_dir)
    target = Store.for_output(spark, output)
    template_dfs: dict[TableSpec, DataFrame] = {}
    ranks: dict[TableSpec, IdRanks] = {}

    def build_templates(spec: TableSpec) -> None:
        template_dfs[spec] = _build_template_rows(source, spec, ranks)
        if spec in _PARENT_TABLES:
            ranks[spec] = IdRanks.of(template_dfs[spec], spec.key, "pattern")

    def write_table(spec: TableSpec) -> None:
        synthetic_table = _SyntheticTable(spec, template_dfs[spec], factor, seed)
        target.table(spec).replace(synthetic_table.rows(_read_valid_rows(source, spec)))

    with scratch_scope(spark):
        for level in DEPENDENCY_LEVELS:
            map_concurrently(spark, build_templates, level)
        map_concurrently(spark, write_table, TABLES)
    return _compare_stores(source, target)


def _read_valid_rows(source: Store, spec: TableSpec) -> DataFrame:
    return source.read(spec).filter(
        f"{violated_rule_names(build_row_rules(spec))} = ''"
    )


def _build_template_rows(
    source: Store, spec: TableSpec, parent_ranks: dict[TableSpec, IdRanks]
) -> DataFrame:
    """Index valid rows from 0 as ``pattern`` and remap foreign keys to their parents' indexes.

    Text columns are dropped so that only narrow rows are joined and sorted.
    """
    source_df = source.read(spec)
    df = _read_valid_rows(source, spec).drop(
        *_TEXT_COLUMNS.values(), *_SYNTHETIC_COLUMNS
    )
    if spec is FAVORITES:
        df = first_per_group(df, ["user_id", "property_id"], [spec.key])
    if spec is IMAGES:
        df = add_group_row_number(df, ["property_id"], ["img_order", spec.key], "slot")
    for key in spec.foreign_keys:
        ranks = parent_ranks[key.parent]
        orphan_hash = f"xxhash64({key.column}) & {2**62 - 1}"
        num_parents = 0 if spec.unique_keys else ranks.size
        parent_index = f"coalesce(pattern, try_mod({orphan_hash}, {num_parents}))"
        remapped_key = f"IF({key.column} IS NULL, NULL, {parent_index})"
        df = ranks.attach(df, key.column, "pattern", skewed_like=source_df)
        df = df.selectExpr(
            f"* EXCEPT ({key.column}, pattern)", f"{remapped_key} AS {key.column}"
        )
        if spec.column(key.column).required:
            df = df.filter(f"{key.column} IS NOT NULL")
    return number_rows(df, [spec.key], "pattern", start=0)


@dataclass(frozen=True)
class _SyntheticTable:
    """Row generator for one table. A template's copies, indexed from 0, get consecutive ids."""

    spec: TableSpec
    patterns: DataFrame
    factor: int
    seed: int

    def rows(self, source_df: DataFrame) -> DataFrame:
        key = self.spec.key
        copy_expr = f"explode(sequence(0L, {self.factor - 1})) AS copy"
        templates_df = self._with_pulls()
        if text_column := _TEXT_COLUMNS.get(self.spec):
            texts_df = resample_texts(
                source_df.select(key, text_column), self.factor, self.seed
            )
            copies_df = templates_df.join(
                texts_df.hint("merge"), key, "left"
            ).selectExpr("*", copy_expr)
            copies_df = copies_df.selectExpr(
                f"* EXCEPT ({text_column})",
                f"{text_column}[int(copy)] AS {text_column}",
            )
        else:
            copies_df = templates_df.selectExpr("*", copy_expr)
        column_exprs = {
            USERS: self._user,
            LISTINGS: self._listing,
            IMAGES: self._image,
            FAVORITES: self._favorite,
            INQUIRIES: self._inquiry,
        }[self.spec]()
        column_exprs[self.spec.key] = self._id("pattern", "copy")
        return select_table_columns(copies_df, self.spec, **column_exprs)

    def _user(self) -> dict[str, str]:
        rng = self._draws
        user_id = self._id("pattern", "copy")
        return {
            "username": f"concat({invented.username(rng)}, '_', {user_id})",
            "email": f"concat({user_id}, '.', {invented.email(rng)})",
            "password_hash": invented.password_hash(rng),
            "phone_number": self._phone(),
            "created_at": self._earlier("created_at"),
        }

    def _listing(self) -> dict[str, str]:
        zipcode_suffix = self._draws.digits("zipcode", 2)
        return {
            "owner_id": self._id("owner_id", self._parent_copy("owner_id")),
            "address": invented.random_street_address(self._draws),
            "price": self._varied("price"),
            "sqft": self._varied("sqft"),
            "zipcode": f"regexp_replace(zipcode, '[0-9][0-9]$', {zipcode_suffix})",
            "listing_at": self._earlier("listing_at"),
        }

    def _image(self) -> dict[str, str]:
        listing_id = self._id("property_id", "copy")
        return {
            "property_id": listing_id,
            "img_url": image_url(listing_id, "slot", "pattern"),
            "img_order": "slot",
        }

    def _favorite(self) -> dict[str, str]:
        return self._interaction("created_at")

    def _inquiry(self) -> dict[str, str]:
        return {
            **self._interaction("inquiry_at"),
            "agent_id": self._id("agent_id", self._parent_copy("agent_id")),
            "phone_number": self._phone(),
        }

    def _interaction(self, time_column: str) -> dict[str, str]:
        """Pair user and listing copies, using the same mapping for favorites and inquiries.

        Each user copy has a fixed delay of up to an hour, which preserves the gaps between events.
        At most one side of a pair is pinned to its first copy; pinning both would yield duplicates.
        """
        pair_rng = SeededRandom(self.seed, "lookalike pairs", "user_id, property_id")
        rotated_copy = (
            f"pmod(copy + {pair_rng.below('turn', self.factor)}, {self.factor})"
        )
        random_fraction = pair_rng.fraction("stay")
        is_user_pinned = (
            f"({random_fraction} < user_id_pull AND user_id_pull > property_id_pull)"
        )
        listing_copy = f"IF({random_fraction} < property_id_pull AND NOT {is_user_pinned}, 0, {rotated_copy})"
        delay = SeededRandom(self.seed, "lookalike users", "user_id, copy").below(
            "delay", 3600
        )
        return {
            "user_id": self._id("user_id", f"IF({is_user_pinned}, 0, copy)"),
            "property_id": self._id("property_id", listing_copy),
            time_column: add_seconds(time_column, delay),
        }

    @property
    def _draws(self) -> SeededRandom:
        return SeededRandom(self.seed, f"lookalike {self.spec.name}", "pattern, copy")

    def _id(self, template_index: str, copy_index: str) -> str:
        return f"({template_index} * {self.factor} + {copy_index} + 1)"

    def _with_pulls(self) -> DataFrame:
        """Add ``<column>_pull``, the probability of pinning each foreign key to the first copy.

        It rises smoothly with the parent's child count, from nearly 0 at the average count to
        nearly 1 well before the geometric mean of that average and the table's row count. Images
        are excluded so that the galleries of different listing copies are never merged.
        """
        df = self.patterns
        for key in () if self.spec is IMAGES else self.spec.foreign_keys:
            child_counts_df = materialize(
                self.patterns.groupBy(key.column).count().dropna()
            )
            avg_count, total_count = (
                child_counts_df.selectExpr("avg(count)", "sum(count)")
                .fillna(1)
                .collect()[0]
            )
            midpoint = 4 * avg_count + math.sqrt(avg_count * total_count) / 16
            probability_expr = (
                f"1 / (1 + pow({midpoint}D / count, 4)) AS {key.column}_pull"
            )
            probabilities_df = child_counts_df.selectExpr(key.column, probability_expr)
            df = lookup_join(
                df, probabilities_df, [key.column], "left", skewed_like=self.patterns
            )
        return df

    def _parent_copy(self, column: str) -> str:
        return f"IF({self._draws.fraction(column)} < {column}_pull, 0, copy)"

    def _earlier(self, time_column: str) -> str:
        return add_seconds(
            time_column, "-" + self._draws.integer(time_column, 1, _EARLIER_SECONDS)
        )

    def _phone(self) -> str:
        return (
            f"IF(trim(phone_number) <> '', {phone_number(self._draws)}, phone_number)"
        )

    def _varied(self, column: str) -> str:
        low, high = self.spec.column(column).bounds
        jittered = f"rint({column} * (0.95D + 0.1D * {self._draws.fraction(column)}))"
        return f"greatest({low}, least({jittered}, {high}))"


def _compare_stores(source: Store, target: Store) -> DataFrame:
    stores_by_column = {"source_value": source, "generated_value": target}
    metric_dfs = [
        _compute_table_metrics(store.read(spec), spec).withColumnRenamed(
            "value", column
        )
        for column, store in stores_by_column.items()
        for spec in TABLES
    ]
    violations_df = find_violations(target, all_foreign_keys=True).selectExpr(
        "'all' AS table_name",
        "'violations' AS measure",
        "double(count(*)) AS generated_value",
    )
    agg_exprs = [f"max({column}) AS {column}" for column in stores_by_column]
    return aggregate_by(
        union_all([*metric_dfs, violations_df]), ["table_name", "measure"], *agg_exprs
    )


def _compute_table_metrics(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Compute a table's row count, mean date, mean text length and main foreign key skew."""
    value_exprs = {
        f"mean_day:{c.name}": time_bucket(c.name, SECONDS_PER_DAY)
        for c in spec.columns
        if c.is_time
    }
    value_exprs |= {
        f"mean_length:{c.name}": f"length({c.name})"
        for c in spec.columns
        if c.max_bytes
    }
    parent_columns = [
        k.column for k in spec.foreign_keys if k.column in ("owner_id", "property_id")
    ]
    partial_sums = [
        f"sum(double({expr})) AS sum_{i}" for i, expr in enumerate(value_exprs.values())
    ]
    metrics = {"rows": "sum(size)"}
    metrics |= {name: f"sum(sum_{i}) / sum(size)" for i, name in enumerate(value_exprs)}
    for column in parent_columns:
        metrics[f"rows_per_parent:{column}"] = "avg(size)"
        metrics[f"largest_share:{column}"] = "max(size) / sum(size)"
    map_entries = ", ".join(
        f"'{name}', double({expr})" for name, expr in metrics.items()
    )
    per_parent_df = aggregate_by(df, parent_columns, "count(*) AS size", *partial_sums)
    totals_df = per_parent_df.selectExpr(f"map({map_entries}) AS found")
    return totals_df.selectExpr(
        f"'{spec.name}' AS table_name", "explode(found) AS (measure, value)"
    )
