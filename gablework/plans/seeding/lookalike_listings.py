"""Generate listings that, unlike uniform samples, preserve source skew and price distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gablework.functions.draws import DEFAULT_SEED, SeededRandom
from gablework.operators.frames import aggregate_by
from gablework.operators.numbering import add_running_total
from gablework.operators.skew import repeat_rows
from gablework.plans.analytics.market import (
    IS_PRICED,
    MARKET_KEYS,
    read_listings_with_city_key,
)
from gablework.schema import LISTINGS
from gablework.sources.scratch import scratch_scope
from gablework.sources.table import resolve_output_folder, publish

# Price and area are binned on a logarithmic scale; each bin spans about 5%.
_BINNED_COLUMNS = ("sqft", "price")
_BIN_WIDTH = 0.05


def seed_lookalike_listings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    factor: int = 2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Publish ``factor`` synthetic listings per source listing that has a status and a price."""
    source_df = read_listings_with_city_key(spark, data_dir).filter(
        f"status IS NOT NULL AND {IS_PRICED}"
    )
    with scratch_scope(spark):
        generated_df = generate_from_histogram(build_histogram(source_df), factor, seed)
        return publish(
            generated_df, resolve_output_folder(spark, output, "lookalike-listings")
        )


def build_histogram(listings_df: DataFrame) -> DataFrame:
    """Count listings by market, status, area bin and price bin.

    Joint counts preserve the correlation between price and area within each market. The counts are
    exact, so the model is independent of partitioning, and it holds no individual listing's values.
    """
    bin_exprs = [
        f"floor(ln({name}) / {_BIN_WIDTH}D) AS {name}_bin" for name in _BINNED_COLUMNS
    ]
    return aggregate_by(
        listings_df, [*MARKET_KEYS, "status", *bin_exprs], "count(*) AS listings"
    )


def generate_from_histogram(
    histogram_df: DataFrame, factor: int, seed: int
) -> DataFrame:
    """Generate ``factor`` times each cell's listings, sampling area and price within its bins."""
    cell_columns = [name for name in histogram_df.columns if name != "listings"]
    random_order = [
        SeededRandom(seed, "lookalike cells", ", ".join(cell_columns)).bits("order"),
        *cell_columns,
    ]
    count_expr = f"{factor:d} * listings"
    df = repeat_rows(
        add_running_total(histogram_df, random_order, count_expr, "last_id"),
        count_expr,
        "copy",
    )
    df = df.selectExpr("last_id - copy + 1 AS property_id", *cell_columns)
    rng = SeededRandom(seed, "lookalike listings", "property_id")

    def sample_within_bin(name: str) -> str:
        column = LISTINGS.column(name)
        value = f"rint(exp(({name}_bin + {rng.fraction(name)}) * {_BIN_WIDTH}D))"
        return (
            f"CAST(least({value}, {column.bounds[1]}) AS {column.sql_type}) AS {name}"
        )

    return df.selectExpr(
        "property_id", *MARKET_KEYS, "status", *map(sample_within_bin, _BINNED_COLUMNS)
    )
