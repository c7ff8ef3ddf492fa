"""Ad hoc SQL queries over the five tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from gablework.functions.text import collation_key
from gablework.sources.store import Store

# Default query: listing supply and user engagement per property type.
INTEREST_BY_PROPERTY_TYPE = """
WITH activity AS (
    SELECT property_id, 1 AS images, 0 AS saves, 0 AS questions FROM property_images
    UNION ALL SELECT property_id, 0, 1, 0 FROM favorites
    UNION ALL SELECT property_id, 0, 0, 1 FROM inquiries
), per_listing AS (
    SELECT property_id, sum(images) AS images, sum(saves) AS saves, sum(questions) AS questions
    FROM activity
    GROUP BY property_id
), per_owner AS (
    SELECT property_type, owner_id, count(*) AS listed,
           sum(images) AS images, sum(saves) AS saves, sum(questions) AS questions
    FROM listings LEFT JOIN per_listing USING (property_id)
    GROUP BY property_type, owner_id
)
SELECT property_type,
       CAST(sum(listed) AS BIGINT) AS listing_count,
       count(user_id) AS known_owner_count,
       CAST(coalesce(sum(images), 0) AS BIGINT) AS image_count,
       CAST(coalesce(sum(saves), 0) AS BIGINT) AS favorite_count,
       CAST(coalesce(sum(questions), 0) AS BIGINT) AS inquiry_count
FROM per_owner LEFT JOIN users ON owner_id = user_id
GROUP BY property_type
"""


def ad_hoc_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str = INTEREST_BY_PROPERTY_TYPE,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a Spark SQL statement with the five tables registered as views.

    ``parameters`` are bound to its ``:name`` markers. Plain ``=`` compares text exactly; use
    ``fold(text)`` to compare, group and sort by the marketplace's collation. Table functions such
    as ``inquiries_between(since, before)`` return a time range and prune files from other months.
    """
    Store(spark, data_dir).register_views()
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION fold(value STRING) RETURNS STRING "
        f"RETURN {collation_key('value')}"
    )
    return spark.sql(statement, args=dict(parameters) if parameters else None)
