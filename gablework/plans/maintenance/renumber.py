"""Renumber table IDs and each listing's image positions to remove gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gablework.functions.text import collation_key
from gablework.operators.frames import alias_expressions, union_all
from gablework.operators.numbering import number_rows, add_group_row_number
from gablework.operators.ranking import first_per_group
from gablework.operators.skew import lookup_join
from gablework.schema import IMAGES, TABLES, TableSpec
from gablework.session import map_concurrently
from gablework.sources.scratch import scratch_scope
from gablework.sources.store import Store, read_table
from gablework.sources.table import publish


def renumber_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a store with consecutive IDs starting at 1, and return the old-to-new ID mapping.

    Row order is preserved and foreign keys are remapped; orphaned references become null. Mappings
    are computed from key columns only and saved in ``output``/_id_map/<table>, so the wide rows are
    joined only once.
    """
    source = Store(spark, data_dir)
    target = Store.for_output(spark, output)

    def assign_new_ids(spec: TableSpec) -> DataFrame:
        keys_df = source.read(spec).select(
            spec.key, *[key.column for key in spec.foreign_keys]
        )
        return number_rows(
            keys_df.withColumnRenamed(spec.key, "old_id"), ["old_id"], "new_id"
        )

    def rewrite_table(spec: TableSpec) -> DataFrame:
        id_map_df = id_maps[spec]
        for key in spec.foreign_keys:
            parent_map_df = id_maps[key.parent].selectExpr(
                f"old_id AS {key.column}", f"new_id AS new_{key.column}"
            )
            id_map_df = lookup_join(
                id_map_df,
                parent_map_df,
                [key.column],
                "left",
                skewed_like=id_maps[spec],
            )
        new_key_columns = {spec.key: "new_id"} | {
            k.column: f"new_{k.column}" for k in spec.foreign_keys
        }
        id_map_df = id_map_df.select("old_id", *new_key_columns.values())
        id_map_df = publish(id_map_df, f"{target.root}/_id_map/{spec.name}")
        df = (
            source.read(spec)
            .withColumnRenamed(spec.key, "old_id")
            .join(id_map_df, "old_id")
        )
        column_exprs = {name: new_key_columns.get(name, name) for name in spec.names}
        target.table(spec).replace(df.selectExpr(*alias_expressions(column_exprs)))
        id_map_df = id_map_df.withColumnRenamed("new_owner_id", "new_user_id")
        return id_map_df.selectExpr(f"'{spec.name}' AS table_name", "*")

    with scratch_scope(spark):
        id_maps = dict(zip(TABLES, map_concurrently(spark, assign_new_ids, TABLES)))
        return union_all(map_concurrently(spark, rewrite_table, TABLES))


def repair_image_slots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each listing's images deduplicated and renumbered from 1; return old and new positions.

    Image order is preserved. Only the first image per listing and URL collation key is retained.
    """
    images_df = read_table(spark, data_dir, IMAGES)
    target = Store.for_output(spark, output)
    with scratch_scope(spark):
        target.table(IMAGES).replace(renumber_images(images_df, skewed_like=images_df))
    old_positions_df = images_df.selectExpr("img_id", "img_order AS old_order")
    report_df = target.read(IMAGES).join(old_positions_df, "img_id")
    return report_df.select(
        "img_id", "property_id", "img_url", "old_order", "img_order"
    )


def renumber_images(images_df: DataFrame, skewed_like: DataFrame) -> DataFrame:
    """Deduplicate each listing's images by URL and renumber them from 1 in their original order."""
    order_by = ["old_order", "img_id"]
    renamed_df = images_df.withColumnRenamed("img_order", "old_order")
    deduplicated_df = first_per_group(
        renamed_df, ["property_id", collation_key("img_url")], order_by
    )
    renumbered_df = add_group_row_number(
        deduplicated_df, ["property_id"], order_by, "img_order", skewed_like
    )
    return renumbered_df.select(*IMAGES.names)
