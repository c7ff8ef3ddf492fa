"""Synthetic data generators for the five tables, satisfying every declared constraint.

A row's values depend only on the seed and its draw number. As a result, only draw numbers and ids
are shuffled, text columns are added last, and the output is identical on any cluster.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gablework.functions import invented
from gablework.functions.clock import timestamp_literal
from gablework.functions.draws import SeededRandom
from gablework.functions.rules import comparison_keys
from gablework.operators.frames import alias_expressions
from gablework.operators.key_pool import KeyPool, sample_distinct_pairs
from gablework.operators.numbering import number_rows
from gablework.operators.unique_keys import deduplicate_by_keys
from gablework.schema import (
    FAVORITES,
    IMAGES,
    INQUIRIES,
    LISTINGS,
    PROPERTY_TYPES,
    STATUSES,
    USERS,
    TableSpec,
)

# Locations, value ranges (inclusive), time spans and formats for generated rows.
CITIES = ("Tallinn", "Tartu", "Pärnu", "Narva", "Viljandi", "Rakvere")
STATES = ("Harju", "Tartu", "Pärnu", "Ida-Viru", "Viljandi", "Lääne-Viru")
PRICES = (30_000, 1_000_000)
BEDROOMS = (1, 7)
BATHROOMS = (1, 5)
AREAS = (400, 10_000)
IMAGE_SLOTS = (1, 10)
ACCOUNT_DAYS = 5 * 365
LISTING_DAYS = 2 * 365
INQUIRY_DAYS = 365
AGENT_SHARE = 0.2
PHONE_PREFIX = "+372"
IMAGE_SIZE = "800/600"

_MIN_ROWS_PER_TASK = 50_000
_MAX_ROWS_PER_TASK = 2_000_000


def generate_users(
    spark: SparkSession, count: int, seed: int, now: datetime, skip_repeats: bool = True
) -> DataFrame:
    """Generate up to ``count`` users, deduplicated on both username and email by default."""
    rng = SeededRandom(seed, USERS.name, "draw")
    identity_exprs = {"username": invented.username(rng), "email": invented.email(rng)}
    candidates_df = _generate_draw_range(spark, count).selectExpr(
        "draw", *alias_expressions(identity_exprs)
    )
    normalized_df = candidates_df.selectExpr(
        "draw", *alias_expressions(comparison_keys(USERS, USERS.unique_keys))
    )
    key_columns = [key.columns for key in USERS.unique_keys]
    accepted_df = (
        deduplicate_by_keys(normalized_df, key_columns, "draw")
        if skip_repeats
        else normalized_df
    ).select("draw")
    if accepted_df.count() == count:
        numbered_df = accepted_df.selectExpr("draw", "draw + 1 AS user_id")
    else:
        numbered_df = number_rows(accepted_df, ["draw"], "user_id")
    return select_table_columns(
        numbered_df,
        USERS,
        **identity_exprs,
        password_hash=invented.password_hash(rng),
        phone_number=phone_number(rng),
        created_at=rng.past("created_at", now, ACCOUNT_DAYS),
    )


def generate_listings(
    spark: SparkSession, count: int, users: KeyPool, seed: int, now: datetime
) -> DataFrame:
    """Generate exactly ``count`` listings. Columns are independent, so land may have bedrooms."""
    rng = SeededRandom(seed, LISTINGS.name, "draw")
    return select_table_columns(
        users.draw(_generate_draw_range(spark, count), "owner_id", rng),
        LISTINGS,
        property_id="draw + 1",
        address=invented.random_street_address(rng),
        city=rng.choice("city", CITIES),
        state=rng.choice("state", STATES),
        zipcode=rng.digits("zipcode", 5),
        price=rng.integer("price", *PRICES),
        description=invented.random_sentences(rng, 3),
        bedrooms=rng.integer("bedrooms", *BEDROOMS),
        bathrooms=rng.integer("bathrooms", *BATHROOMS),
        sqft=rng.integer("sqft", *AREAS),
        listing_at=rng.past("listing_at", now, LISTING_DAYS),
        status=rng.choice("status", STATUSES),
        property_type=rng.choice("property_type", PROPERTY_TYPES),
    )


def generate_images(
    spark: SparkSession,
    count: int,
    listings: KeyPool,
    seed: int,
    skip_repeats: bool = True,
) -> DataFrame:
    """Generate up to ``count`` images, deduplicated on (listing, slot) by default."""
    rng = SeededRandom(seed, IMAGES.name, "draw")
    slot_exprs = {
        "property_id": rng.below("property_id", listings.size),
        "img_order": rng.integer("img_order", *IMAGE_SLOTS),
    }
    candidates_df = _generate_draw_range(spark, count).selectExpr(
        "draw", *alias_expressions(slot_exprs)
    )
    numbered_df = candidates_df.selectExpr("*", "draw + 1 AS img_id")
    if skip_repeats:
        accepted_df = deduplicate_by_keys(
            candidates_df, [list(slot_exprs)], "draw"
        ).select("draw")
        numbered_df = number_rows(accepted_df, ["draw"], "img_id").selectExpr(
            "*", *alias_expressions(slot_exprs)
        )
    return select_table_columns(
        listings.resolve(numbered_df, "property_id"),
        IMAGES,
        img_url=image_url("property_id", "img_order", "draw"),
        alt_text="concat('Property ', property_id, ' image ', img_order)",
    )


def generate_favorites(
    spark: SparkSession,
    count: int,
    users: KeyPool,
    listings: KeyPool,
    seed: int,
    now: datetime,
    first_draw: int = 0,
) -> DataFrame:
    """Exactly ``count`` different pairs of a user and a listing, all saved at ``now``.

    They also differ from those of all draws before ``first_draw``.
    """
    if first_draw + count > users.size * listings.size:
        raise ValueError(
            f"{users.size} users and {listings.size} listings don't make {count} different pairs."
        )
    pairs_df = sample_distinct_pairs(
        _generate_draw_range(spark, count, first_draw),
        SeededRandom(seed, FAVORITES.name, "draw"),
        ("user_id", users),
        ("property_id", listings),
    )
    return select_table_columns(
        pairs_df, FAVORITES, favorite_id="draw + 1", created_at=timestamp_literal(now)
    )


def generate_inquiries(
    spark: SparkSession,
    count: int,
    users: KeyPool,
    listings: KeyPool,
    seed: int,
    now: datetime,
    agent_share: float = AGENT_SHARE,
) -> DataFrame:
    """Generate exactly ``count`` inquiries. Each has an agent with probability ``agent_share``."""
    rng = SeededRandom(seed, INQUIRIES.name, "draw")
    has_agent = rng.chance("handled", agent_share)
    df = positions_df = _generate_draw_range(spark, count).selectExpr(
        "draw",
        f"{rng.below('user_id', users.size)} AS user_id",
        f"{rng.below('property_id', listings.size)} AS property_id",
        f"IF({has_agent}, {rng.below('agent_id', users.size)}, NULL) AS agent_id",
    )
    for column, pool in (
        ("user_id", users),
        ("property_id", listings),
        ("agent_id", users),
    ):
        df = pool.resolve(df, column, skewed_like=positions_df)
    return select_table_columns(
        df,
        INQUIRIES,
        inquiry_id="draw + 1",
        message=invented.random_sentences(rng, 2),
        phone_number="NULL",
        inquiry_at=rng.past("inquiry_at", now, INQUIRY_DAYS),
    )


def phone_number(rng: SeededRandom) -> str:
    return f"concat('{PHONE_PREFIX}', {rng.digits('phone_number', 8)})"


def image_url(listing_id: str, slot: str, serial: str) -> str:
    return (
        f"concat('https://{invented.IMAGE_HOST}/seed/', "
        f"{listing_id}, '-', {slot}, '-', {serial}, '/{IMAGE_SIZE}')"
    )


def select_table_columns(
    rows: DataFrame, spec: TableSpec, **column_exprs: str
) -> DataFrame:
    """Select and cast the table's columns in order, from ``column_exprs`` or else from ``rows``."""
    return rows.selectExpr(
        *[
            f"CAST({column_exprs.get(c.name, c.name)} AS {c.sql_type}) AS {c.name}"
            for c in spec.columns
        ]
    )


def _generate_draw_range(spark: SparkSession, count: int, first: int = 0) -> DataFrame:
    parallelism = min(
        spark.sparkContext.defaultParallelism, count // _MIN_ROWS_PER_TASK
    )
    num_partitions = max(1, parallelism, math.ceil(count / _MAX_ROWS_PER_TASK))
    return spark.range(first, first + count, 1, num_partitions).toDF("draw")
