"""Additive models with one effect per level of each factor, fitted by grouped aggregation.

There are too many trucks and operators for a weight vector on one machine, so the model is stored
as a table. Factors are fitted sequentially, each to the residuals of the earlier ones, in one pass
per factor. Effects are shrunk towards zero for levels with few trips, and are zero for null or
unseen levels.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    exp,
    expr,
    from_json,
    greatest,
    least,
    lit,
    log,
    negative,
    percentile_approx,
    when,
    zeroifnull,
)

from haulhouse.storage.scratch import materialize
from haulhouse.storage.tables import Table

Estimator = Callable[[Column, Column], Column]

# The effects of each factor's most frequent levels, such as a shared truck code, are inlined in the
# query plan. This avoids join skew on hot keys, and a low-cardinality factor needs no join at all.
INLINE_LEVELS = 64


def mean_shift(target: Column, score: Column) -> Column:
    """Estimate an effect as the mean residual."""
    return avg(target - score)


def median_shift(prior_rows: float) -> Estimator:
    """Return an estimator of a level's median residual, shrunk towards zero by `prior_rows`."""

    def estimate(target: Column, score: Column) -> Column:
        row_count = count("*")
        return (
            percentile_approx(target - score, 0.5, 1000)
            * row_count
            / (row_count + prior_rows)
        )

    return estimate


def clipped_mean_shift(prior_rows: float, limit: float) -> Estimator:
    """Return an estimator of a level's shrunk mean residual, clipping residuals to +/- `limit`."""

    def estimate(target: Column, score: Column) -> Column:
        residual = greatest(least(target - score, lit(limit)), lit(-limit))
        return F.sum(residual) / (count("*") + prior_rows)

    return estimate


def odds_shift(prior_cases: float) -> Estimator:
    """Return an estimator of observed minus predicted log-odds, smoothed by `prior_cases`."""

    def log_odds(positives: Column) -> Column:
        return log((positives + prior_cases) / (count("*") - positives + prior_cases))

    return lambda target, score: log_odds(count_if(target)) - log_odds(
        F.sum(sigmoid(score))
    )


def sigmoid(log_odds: Column | str) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(negative(log_odds)))


@dataclass(frozen=True)
class Factor:
    """A categorical feature: a SQL expression for a row's level and an estimator of its effects."""

    name: str
    level: str
    estimator: Estimator


@dataclass(frozen=True)
class EffectsModel:
    """A fitted model: an intercept, plus a level expression and (level, effect) table per factor.

    `inline` holds a copy of the effects of each factor's most frequent levels.
    """

    intercept: float
    levels: Mapping[str, str]
    inline: Mapping[str, Mapping[str, float]]
    effects: Mapping[str, DataFrame]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        target: Column,
        intercept_estimator: Estimator,
        factors: Sequence[Factor],
    ) -> "EffectsModel":
        """Fit the intercept with `intercept_estimator`, then the factors in the order given."""
        model = cls(
            df.select(intercept_estimator(target, lit(0.0))).first()[0] or 0.0,
            {},
            {},
            {},
        )
        for factor in factors:
            estimate = factor.estimator(target, col("score"))
            effects = materialize(
                model.score(df)
                .groupBy(_level_column(factor.level).alias("level"))
                .agg(estimate.alias("effect"), count("*").alias("rows"))
                .dropna()
                .withColumn("factor", lit(factor.name))
            )
            by_frequency = effects.orderBy(desc("rows"), "level").select(
                "level", "effect"
            )
            model = cls(
                model.intercept,
                {**model.levels, factor.name: factor.level},
                {**model.inline, factor.name: dict(by_frequency.take(INLINE_LEVELS))},
                {**model.effects, factor.name: effects},
            )
        return model

    def score(self, df: DataFrame) -> DataFrame:
        """Add `score`, the intercept plus each row's effects."""
        scored = df.withColumn("score", lit(self.intercept))
        for name, expression in self.levels.items():
            level = _level_column(expression)
            inline_effects = self.inline[name]
            effect = from_json(lit(json.dumps(inline_effects)), "map<string, double>")[
                level
            ]
            if len(inline_effects) >= INLINE_LEVELS:
                # Give rows that need no lookup salted, non-matching join keys to avoid skew.
                lookup_key = when(effect.isNull(), concat(lit("="), level))
                join_key = coalesce(lookup_key, F.hex(F.hash(*df.columns)))
                lookup = self.effects[name].selectExpr(
                    "concat('=', level) AS key", "effect"
                )
                scored = scored.join(lookup, join_key == lookup["key"], "left")
                effect = coalesce(effect, lookup["effect"])
            score = col("score") + zeroifnull(effect)
            scored = scored.select(*df.columns, score.alias("score"))
        return scored

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the model, atomically replacing any existing one at `location`."""
        effects = reduce(DataFrame.unionByName, self.effects.values())
        properties = {
            "intercept": self.intercept,
            "levels": self.levels,
            "inline": self.inline,
        }
        Table(spark, location, block_by="factor").overwrite(
            effects, properties, regroup=False
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "EffectsModel":
        """Load the model saved at `location`."""
        snapshot = Table(spark, location).snapshot()
        if not snapshot.exists:
            raise FileNotFoundError(f"No model has been saved at {location}")
        effects = {
            name: snapshot.read([name]) for name in snapshot.properties["levels"]
        }
        return cls(effects=effects, **snapshot.properties)


def _level_column(expression: str) -> Column:
    return expr(f"string({expression})")
