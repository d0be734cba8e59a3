"""Feature imputation and scaling, fitted on the training data only."""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit, xxhash64

from caderneta.credit.examples import EXAMPLE_KEY, FEATURES
from caderneta.operators.execution import map_concurrently

FEATURES_COLUMN = "features"

# Seeded sampling depends on partitioning, so the partition count is configured explicitly and saved with every
# model. It is never derived from data or cluster size. Aim for about one million examples per partition.
FIT_PARTITIONS_SETTING = "spark.caderneta.fitPartitions"
DEFAULT_FIT_PARTITIONS = 4

# Several narrow aggregations, each reading only its own columns, are much faster than one over dozens of features.
_STATS_BATCH_SIZE = 9


@dataclass(frozen=True)
class Preparation:
    """Standardise features using their training mean and standard deviation.

    Nulls are imputed with the mean, so every scaled feature has mean 0 on the training set.
    """

    moments: dict[str, Sequence[float]]

    @property
    def features(self) -> list[str]:
        return list(self.moments)

    @classmethod
    def learn(cls, df: DataFrame, features: Sequence[str]) -> tuple[Preparation, int]:
        """Fit a scaler on `df` and return it with the row count."""
        # Constant features must scale to exactly 0, or a solver would treat rounding error in the mean as signal.
        stat_exprs = [
            f"if(min({name}) = max({name}), array(double(min({name})), 0D), array(avg({name}), stddev_pop({name})))"
            for name in features
        ]
        batches = [
            stat_exprs[start : start + _STATS_BATCH_SIZE]
            for start in range(0, len(stat_exprs), _STATS_BATCH_SIZE)
        ]
        stats = map_concurrently(
            lambda batch: df.selectExpr("count(*)", *batch).first(), batches or [[]]
        )
        row_count = stats[0][0]
        moments = [pair for row in stats for pair in row[1:]]
        return (
            cls(
                {
                    name: (mean or 0.0, std or 1.0)
                    for name, (mean, std) in zip(features, moments)
                }
            ),
            row_count,
        )

    def only(self, features: Iterable[str]) -> Preparation:
        return Preparation({name: self.moments[name] for name in features})

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute null feature values with the training mean, without scaling."""
        return df.withColumns(
            {
                name: coalesce(name, lit(mean))
                for name, (mean, _) in self.moments.items()
            }
        )

    def scaled(self, feature: str) -> str:
        """Return the SQL expression that standardises and imputes the feature."""
        mean, std = self.moments[feature]
        return f"zeroifnull(({feature} - double('{mean!r}')) / double('{std!r}'))"

    def _scaled_column(self, feature: str) -> str:
        """Return the scaled column's name, which encodes the moments so a different scaler cannot reuse it."""
        return f"_{feature}_{struct.pack('>2d', *self.moments[feature]).hex()}"

    def scale(self, df: DataFrame) -> DataFrame:
        """Replace raw features with scaled columns, for a DataFrame that is cached and shared by many models.

        Those models then run the same generated code, which is compiled once rather than for every fold and subset.
        """
        scaled_columns = {
            self._scaled_column(name): expr(self.scaled(name)) for name in self.features
        }
        return df.withColumns(scaled_columns).drop(*self.features)

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the scaled feature vector to a raw DataFrame or to the output of `scale`.

        Each fit builds the vector several times, so this uses `array_to_vector`, which is cheaper than
        VectorAssembler. The size is set in the column metadata so later stages need not read a row to infer it.
        """
        columns = set(df.columns)
        exprs = [
            col if (col := self._scaled_column(name)) in columns else self.scaled(name)
            for name in self.features
        ]
        vector = array_to_vector(expr(f"array({', '.join(exprs)})"))
        return df.select(
            "*",
            vector.alias(
                FEATURES_COLUMN, metadata={"ml_attr": {"num_attrs": len(self.features)}}
            ),
        )


@dataclass(frozen=True)
class TrainingData:
    """Labelled `examples`, the scaler fitted on them, and the scaled `rows`, cached for repeated passes."""

    examples: DataFrame
    rows: DataFrame
    preparation: Preparation
    count: int

    def only(self, features: Iterable[str]) -> TrainingData:
        return replace(self, preparation=self.preparation.only(features))

    def vectors(self) -> DataFrame:
        if not self.count:
            raise ValueError("there are no examples to learn from")
        return self.preparation.apply(self.rows)


def fit_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(FIT_PARTITIONS_SETTING, str(DEFAULT_FIT_PARTITIONS)))


def repartition_for_training(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Hash-partition by `key` and sort each partition by a hash of the key.

    This balances the partitions and makes seeded training deterministic, even when a lost partition is
    recomputed.
    """
    return df.repartition(fit_partitions(df.sparkSession), *key).sortWithinPartitions(
        xxhash64(*key)
    )


@contextmanager
def training_data(
    examples: DataFrame,
    features: Sequence[str] = FEATURES,
    key: Sequence[str] = EXAMPLE_KEY,
) -> Iterator[TrainingData]:
    """Repartition, scale and cache the examples for training, and unpersist them on exit."""
    scaler, row_count = Preparation.learn(examples, features)
    scaled_df = scaler.scale(repartition_for_training(examples, key)).persist()
    try:
        yield TrainingData(examples, scaled_df, scaler, row_count)
    finally:
        scaled_df.unpersist()
