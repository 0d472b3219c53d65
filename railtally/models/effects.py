"""An additive model with coefficients stored as DataFrames.

A prediction is a baseline plus one effect per factor, such as the line or the train. With one
coefficient per train, a vector would be too large to copy to every task, so each factor's effects
are kept in a DataFrame, fitted by aggregation and applied with a join.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.operators.joins import lookup_join
from railtally.operators.quantiles import histogram, median, row_count
from railtally.workspace import materialize

# Aggregates ``residual`` by factor level to a central value (``typical``) and count (``examples``).
Centre = Callable[[DataFrame, str], DataFrame]


@dataclass(frozen=True)
class EffectsModel:
    start: Column
    effects: Mapping[str, DataFrame]

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``. Null or unseen factor levels contribute zero."""
        df = df.withColumn(output_col, self.start.cast("double"))
        for factor, effects in self.effects.items():
            total = F.col(output_col) + F.coalesce("effect", F.lit(0.0))
            df = (
                lookup_join(df, effects, [factor], "left")
                .withColumn(output_col, total)
                .drop("effect")
            )
        return df


def fit_effects(
    training: DataFrame,
    target: Column,
    baseline: Column,
    factors: Sequence[str],
    aggregate: Centre,
    prior_examples: float,
) -> EffectsModel:
    """Fit the factors sequentially, each on the residuals of the preceding factors.

    Each effect is shrunk towards zero, as if ``prior_examples`` extra examples had zero effect.
    """
    model = EffectsModel(baseline, {})
    shrunk_effect = (
        F.col("typical") * F.col("examples") / (F.col("examples") + prior_examples)
    )
    for factor in factors:
        residuals = model.predict(training, "fitted").select(
            factor, (target - F.col("fitted")).alias("residual")
        )
        # Round to six decimals to mask floating-point differences caused by summation order.
        effects = aggregate(residuals, factor).select(
            factor, F.round(shrunk_effect, 6).alias("effect")
        )
        model = EffectsModel(baseline, {**model.effects, factor: materialize(effects)})
    return model


def mean_residual(residuals: DataFrame, factor: str) -> DataFrame:
    """Return the mean residual per factor level, which minimises squared error."""
    return residuals.groupBy(factor).agg(
        F.avg("residual").alias("typical"), F.count("*").alias("examples")
    )


def median_residual(residuals: DataFrame, factor: str) -> DataFrame:
    """Return the median residual per factor level (0.1 precision), which minimises absolute error."""
    quantised = residuals.withColumn(
        "tenths", F.rint(F.col("residual") * 10).cast("long")
    )
    return histogram(quantised, [factor], "tenths").agg(
        (median("tenths") / 10).alias("typical"), row_count().alias("examples")
    )
