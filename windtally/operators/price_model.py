"""Regression of hourly prices on weather and calendar features, for scenarios without a model run."""

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windtally.functions.calendar import hour_of_day
from windtally.functions.numbers import clamp
from windtally.operators.prices import filter_known_regions
from windtally.operators.profiles import SCENARIO_HOUR_KEYS
from windtally.operators.selection import exact_quantiles
from windtally.operators.tidy import filter_valid_hours, filter_not_null
from windtally.runtime.scratch import materialize, prepare_aggregate_lookup
from windtally.study import HOURS_PER_YEAR, TECH_CODES

EXAMPLE_KEYS = ["scenario", "region_name", "model_year", "hour_no"]

_TECHS = tuple(dict.fromkeys(TECH_CODES.values()))
_CATEGORICAL_FEATURES = ["region_name", "model_year", "clock_hour"]
_WEATHER_FEATURES = [
    f"{scope}_{tech}" for scope in ("own", "system") for tech in _TECHS
]
_SEASONAL_FEATURES = ["season_sin", "season_cos"]
_RIDGE_PENALTY = 0.01


def build_weather_features(profiles: DataFrame) -> DataFrame:
    """Build calendar, regional and system-wide unavailability features per scenario, region and hour.

    A region without a technology falls back to the system-wide mean, as it imports that power.
    """
    unavailability = clamp(F.col("unavailability"), 0.0, 1.0)
    regional = (
        filter_not_null(profiles, "unavailability")
        .repartition(*SCENARIO_HOUR_KEYS)
        .groupBy(*SCENARIO_HOUR_KEYS, "region_name")
        .agg(
            *(
                F.avg(F.when(F.col("tech") == tech, unavailability)).alias(tech)
                for tech in _TECHS
            )
        )
    )
    features = {"clock_hour": hour_of_day(F.col("hour_no"))}
    for tech in _TECHS:
        system_mean = F.coalesce(
            F.avg(tech).over(Window.partitionBy(*SCENARIO_HOUR_KEYS)), F.lit(1.0)
        )
        features |= {
            f"own_{tech}": F.coalesce(tech, system_mean),
            f"system_{tech}": system_mean,
        }
    angle = F.col("hour_no") * (2 * math.pi / HOURS_PER_YEAR)
    features |= dict(zip(_SEASONAL_FEATURES, (F.sin(angle), F.cos(angle))))
    return regional.withColumns(features).drop(*_TECHS)


def build_training_examples(
    region_results: DataFrame, regions: DataFrame, features: DataFrame
) -> DataFrame:
    """Join the mean raw ``price`` of each modelled hour to its weather features (inner join)."""
    priced = filter_not_null(filter_valid_hours(region_results), "model_year", "price")
    by_hour = filter_known_regions(priced, regions).groupBy(*EXAMPLE_KEYS)
    return by_hour.agg(F.avg("price").alias("price")).join(
        features, [*SCENARIO_HOUR_KEYS, "region_name"]
    )


def winsorize_prices(examples: DataFrame) -> DataFrame:
    """Clip each region's prices to its 1st and 99th percentiles.

    Scarcity spikes are not caused by weather alone and would dominate a least-squares fit of the
    typical hour. They do contribute to the mean price, so do not train a model that predicts means
    on winsorized data.
    """
    bounds = exact_quantiles(
        examples, ["region_name"], "price", {"low": 0.01, "high": 0.99}
    )
    with_bounds = examples.join(prepare_aggregate_lookup(bounds), "region_name")
    return with_bounds.withColumn("price", F.least(F.greatest("price", "low"), "high"))


def fit_price_model(training: DataFrame) -> PipelineModel:
    """Fit a ridge regression whose ``transform`` adds ``predicted_price`` (0 if ``training`` is empty)."""
    label = F.col("price").alias("label")
    labelled = materialize(
        training.select(
            *_CATEGORICAL_FEATURES, *_WEATHER_FEATURES, *_SEASONAL_FEATURES, label
        )
    )
    if labelled.isEmpty():
        zero_predictor = SQLTransformer(
            statement="SELECT *, 0D AS predicted_price FROM __THIS__"
        )
        return PipelineModel([zero_predictor])
    index_cols = [f"{name}_index" for name in _CATEGORICAL_FEATURES]
    one_hot_cols = [f"{name}_flags" for name in _CATEGORICAL_FEATURES]
    stages = [
        StringIndexer(
            inputCols=_CATEGORICAL_FEATURES,
            outputCols=index_cols,
            handleInvalid="keep",
            stringOrderType="alphabetAsc",
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(
            inputCols=[*one_hot_cols, *_WEATHER_FEATURES, *_SEASONAL_FEATURES],
            outputCol="features",
        ),
        LinearRegression(
            solver="normal", regParam=_RIDGE_PENALTY, predictionCol="predicted_price"
        ),
    ]
    return Pipeline(stages=stages).fit(labelled)


def predict_yearly_prices(
    model: PipelineModel, features: DataFrame, model_years: Sequence[int] | None = None
) -> DataFrame:
    """Predict the mean price per scenario, region and year, by default for all training years."""
    if model_years is None:
        indexers = [
            stage for stage in model.stages if isinstance(stage, StringIndexerModel)
        ]
        year_index = _CATEGORICAL_FEATURES.index("model_year")
        model_years = [
            int(year)
            for indexer in indexers
            for year in indexer.labelsArray[year_index]
        ]
    years = F.explode(F.lit(sorted(set(model_years))).cast("array<int>"))
    predictions = model.transform(
        filter_valid_hours(features).withColumn("model_year", years)
    )
    return predictions.groupBy("scenario", "region_name", "model_year").agg(
        F.count("*").alias("n_hours"),
        F.avg("predicted_price").alias("predicted_mean_price"),
    )
