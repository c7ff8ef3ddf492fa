"""Activity totals per user, listing and agent.

Each child table is aggregated before it is joined to its parent. This prevents join fan-out from
inflating counts and reduces each hot key to a single row before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from gablework.operators.frames import aggregate_by, union_all
from gablework.operators.skew import lookup_join
from gablework.schema import FAVORITES, IMAGES, INQUIRIES, LISTINGS, USERS
from gablework.sources.store import Store
from gablework.sources.table import resolve_output_folder, publish


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's totals as owner, saver, inquirer and agent, and last activity time."""
    store = Store(spark, data_dir)
    inquiries = store.read(INQUIRIES)
    saves = aggregate_by(
        store.read(FAVORITES), ["user_id", "property_id"], "max(created_at) AS at"
    )
    activities = [
        store.read(LISTINGS).selectExpr(
            "owner_id AS user_id",
            "listing_at AS at",
            "true AS listed",
            "status = 'active' AS active",
        ),
        saves.selectExpr("user_id", "at", "true AS saved"),
        inquiries.selectExpr("user_id", "inquiry_at AS at", "true AS asked"),
        inquiries.selectExpr("agent_id AS user_id", "true AS handled").filter(
            "user_id IS NOT NULL"
        ),
    ]
    metric_flags = {
        "listing_count": "listed",
        "active_listing_count": "active",
        "saved_listing_count": "saved",
        "inquiry_count": "asked",
        "handled_count": "handled",
    }
    totals = aggregate_by(
        union_all(activities),
        ["user_id"],
        *[f"count_if({flag}) AS {name}" for name, flag in metric_flags.items()],
        "max(at) AS last_activity_at",
    )
    users = store.read(USERS).select("user_id", "username")
    return users.join(totals, "user_id", "left").fillna(0, list(metric_flags))


def listing_overview(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one denormalized row per listing with its owner, cover image and engagement."""
    store = Store(spark, data_dir)
    image_stats = aggregate_by(
        store.read(IMAGES),
        ["property_id"],
        "count(*) AS image_count",
        "min_by(img_url, struct(img_order, img_id)) AS cover_url",
    )
    savers = store.read(FAVORITES).select("property_id", "user_id").distinct()
    engagement = aggregate_by(
        union_all([savers, store.read(INQUIRIES).select("property_id", "inquiry_at")]),
        ["property_id"],
        "count(user_id) AS saver_count",
        "count(inquiry_at) AS inquiry_count",
        "max(inquiry_at) AS last_inquiry_at",
    )
    listings = store.read(LISTINGS).select(
        "property_id", "city", "price", "status", "owner_id"
    )
    owners = store.read(USERS).selectExpr(
        "user_id AS owner_id", "username AS owner_name"
    )
    overview = (
        lookup_join(listings, owners, ["owner_id"], "left")
        .drop("owner_id")
        .join(image_stats, "property_id", "left")
        .join(engagement, "property_id", "left")
        .fillna(0, ["image_count", "saver_count", "inquiry_count"])
    )
    return publish(overview, resolve_output_folder(spark, output, "listing-overview"))


def agent_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's monthly inquiry, inquirer and listing counts, and share of inquiries."""
    store = Store(spark, data_dir)
    month_expr = "trunc(CAST(inquiry_at AS DATE), 'MONTH') AS month_start"
    handled_inquiries = store.read(INQUIRIES).filter("agent_id IS NOT NULL")
    per_agent = aggregate_by(
        handled_inquiries,
        ["agent_id", month_expr],
        "count(*) AS inquiry_count",
        "count(DISTINCT user_id) AS inquirer_count",
        "count(DISTINCT property_id) AS listing_count",
    )
    # One row per month, so the size of this broadcast is bounded.
    per_month = broadcast(
        aggregate_by(handled_inquiries, [month_expr], "count(*) AS month_count")
    )
    agents = store.read(USERS).selectExpr(
        "user_id AS agent_id", "username AS agent_name"
    )
    return (
        per_agent.join(agents, "agent_id", "left")
        .join(per_month, "month_start")
        .selectExpr(
            "agent_id",
            "month_start",
            "agent_name",
            "inquiry_count",
            "inquirer_count",
            "listing_count",
            "inquiry_count / month_count AS month_share",
        )
    )
