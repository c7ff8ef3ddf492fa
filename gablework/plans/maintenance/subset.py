"""Sample a small, referentially consistent test database from a larger one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gablework.functions.draws import DEFAULT_SEED, SeededRandom
from gablework.operators.frames import union_all
from gablework.operators.id_set import IdSet
from gablework.schema import DEPENDENCY_LEVELS, LISTINGS, TABLES, USERS, TableSpec
from gablework.session import map_concurrently
from gablework.sources.store import Store


def sample_consistent_subset(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    share: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a store with a ``share`` of the listings and related rows, and return the row ids.

    Related rows are the listings' images, favorites and inquiries, plus every referenced user.
    Sampling depends only on the listing id, so child rows are filtered at scan time, before joins.
    """
    source = Store(spark, data_dir)
    target = Store.for_output(spark, output)
    is_sampled = SeededRandom(seed, LISTINGS.name, "property_id").chance(
        "subset", share
    )
    target.table(LISTINGS).replace(source.read(LISTINGS).filter(is_sampled))
    sampled_ids = IdSet.of(target.read(LISTINGS), "property_id")

    def write_child_table(spec: TableSpec) -> None:
        target.table(spec).replace(
            sampled_ids.keep(source.read(spec).filter(is_sampled), "property_id")
        )

    map_concurrently(spark, write_child_table, DEPENDENCY_LEVELS[-1])
    referenced_user_ids = union_all(
        target.read(spec).selectExpr(f"{key.column} AS user_id")
        for spec in TABLES
        for key in spec.foreign_keys
        if key.parent is USERS
    )
    target.table(USERS).replace(
        source.read(USERS).join(referenced_user_ids.distinct(), "user_id", "left_semi")
    )
    return union_all(
        target.read(spec).selectExpr(
            f"'{spec.name}' AS table_name", f"{spec.key} AS row_id"
        )
        for spec in TABLES
    )
