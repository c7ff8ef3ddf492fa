"""Linear models over SQL expressions, trained with MLlib and scored in plain SQL."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gablework.operators.frames import records_frame
from gablework.schema import PROPERTY_TYPES
from gablework.sources.table import Table, publish

# Hold out every fifth listing from training so that models are evaluated on unseen data.
IS_HELD_OUT = "pmod(property_id, 5) = 0"
TYPE_FLAGS = tuple(
    f"double(property_type <=> '{property_type}')"
    for property_type in PROPERTY_TYPES[1:]
)


@dataclass(frozen=True)
class InlierRange:
    """The median of ``expression`` and the bounds separating plausible values from placeholders."""

    expression: str
    low: float
    median: float
    high: float

    @property
    def holds(self) -> str:
        return f"({self.expression} BETWEEN {self.low}D AND {self.high}D)"

    @property
    def offset(self) -> str:
        """SQL for the median-centered value, or 0 if the value is null or out of range."""
        return f"IF({self.holds}, {self.expression} - {self.median}D, 0D)"


def compute_inlier_ranges(
    df: DataFrame, expressions: Sequence[str]
) -> list[InlierRange]:
    """Return each expression's p5-p95 range, padded on both sides by its width (at least 1)."""
    names = [f"value_{i}" for i in range(len(expressions))]
    values = df.selectExpr(*[f"double({expr})" for expr in expressions]).toDF(*names)
    quantile_exprs = [
        f"percentile_approx({name}, array(0.05, 0.5, 0.95), 200)" for name in names
    ]
    ranges = []
    for expression, quantiles in zip(
        expressions, values.selectExpr(*quantile_exprs).collect()[0]
    ):
        if quantiles is None:
            raise ValueError("There are no listings to learn from.")
        low, median, high = quantiles
        margin = max(high - low, 1.0)
        ranges.append(InlierRange(expression, low - margin, median, high + margin))
    return ranges


@dataclass(frozen=True)
class LinearScore:
    """A weighted sum of SQL expressions; the intercept is the weight of ``1``."""

    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        estimator: Estimator,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        weight: str = "1",
    ) -> LinearScore:
        train_df = df.select(
            array_to_vector(F.expr(f"array({', '.join(features)})")).alias("features"),
            F.expr(f"double({label}) AS label"),
            F.expr(f"double({weight}) AS weight"),
        )
        model = estimator.setWeightCol("weight").fit(train_df)
        return cls(
            {
                "1": model.intercept,
                **dict(zip(features, map(float, model.coefficients))),
            }
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearScore:
        return cls(dict(Table(spark, path).read().collect()))

    def save(self, spark: SparkSession, path: str) -> None:
        terms = list(self.weights.items())
        publish(records_frame(spark, terms, feature="string", weight="double"), path)

    @property
    def expression(self) -> str:
        terms = [
            f"double('{weight}') * {term}"
            for term, weight in sorted(self.weights.items())
        ]
        return f"({' + '.join(terms)})"
