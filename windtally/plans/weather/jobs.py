"""Jobs that explore the wind and solar profiles across weather scenarios."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windtally.functions.calendar import is_test_day
from windtally.operators import clustering, price_model, sequences, similarity
from windtally.plans.study_data import StudyData
from windtally.runtime import files
from windtally.runtime.scratch import materialize
from windtally.sinks.output import Output
from windtally.study import MODEL_TARGET_YEAR, Scenarios

_PRICE_MODEL = "price_model"


def low_wind_spells(
    spark: SparkSession,
    data_dir: str,
    *,
    scenarios: Scenarios = None,
    threshold: float = 0.9,
    min_hours: int = 6,
) -> DataFrame:
    """Find sustained low-wind periods in each region's wind profile."""
    region_profiles = StudyData(spark, data_dir, scenarios).region_profiles()
    return sequences.find_calm_spells(region_profiles, threshold, min_hours)


def zone_profile_correlation(
    spark: SparkSession,
    data_dir: str,
    *,
    scenarios: Scenarios = None,
    target_year: int = MODEL_TARGET_YEAR,
) -> DataFrame:
    """Compute pairwise correlations between the profiles of different zones and technologies."""
    zone_profiles = StudyData(spark, data_dir, scenarios).zone_profiles(target_year)
    return similarity.profile_correlation(zone_profiles)


def representative_scenarios(
    spark: SparkSession,
    data_dir: str,
    *,
    scenarios: Scenarios = None,
    target_year: int = MODEL_TARGET_YEAR,
    n_picks: int = 3,
) -> DataFrame:
    """Select a representative subset of weather scenarios to reduce market-model runs."""
    zone_profiles = StudyData(spark, data_dir, scenarios).zone_profiles(target_year)
    return similarity.select_representative_scenarios(zone_profiles, n_picks)


def typical_day_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    scenarios: Scenarios = None,
    target_year: int = MODEL_TARGET_YEAR,
    n_clusters: int = 4,
) -> DataFrame:
    """Cluster each zone's days into typical days, and write each cluster's centroid and size."""
    zone_profiles = StudyData(spark, data_dir, scenarios).zone_profiles(target_year)
    result = clustering.cluster_typical_days(zone_profiles, n_clusters)
    with Output(spark, out_dir) as out:
        clusters = result.clusters.withColumn("target_year", F.lit(target_year))
        sort_cols = ["zone_name", "technology", "cluster_no"]
        partitions = {"target_year": [target_year]}
        out.side_table(
            "typical_days",
            clusters,
            ["target_year"],
            covering=partitions,
            order_by=sort_cols,
        )
    return result.days


def profile_gap_filling(
    spark: SparkSession, data_dir: str, *, hold_out_every: int = 23
) -> DataFrame:
    """Impute unparseable profile values, which would otherwise leave gaps in the model input.

    To evaluate the imputation, the known value of every ``hold_out_every``-th hour is held out and
    imputed as well. Pass 0 to disable the holdout.
    """
    is_held_out = (
        F.col("hour_no") % hold_out_every == 0 if hold_out_every else F.lit(False)
    )
    return sequences.fill_gaps(StudyData(spark, data_dir).zone_profiles(), is_held_out)


def price_from_weather_model(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    scenarios: Scenarios = None,
    target_year: int = MODEL_TARGET_YEAR,
) -> DataFrame:
    """Train and save a model that predicts hourly prices from wind, solar and calendar features.

    Every fifth day is held out as the test set. Returns those days with actual and predicted prices.
    """
    examples = _build_training_examples(
        StudyData(spark, data_dir, scenarios), target_year
    )
    is_test = is_test_day(F.col("hour_no"))
    model = price_model.fit_price_model(
        price_model.winsorize_prices(examples.filter(~is_test))
    )
    with Output(spark, out_dir) as out:
        model.save(out.new_version(_PRICE_MODEL))
    predictions = model.transform(examples.filter(is_test))
    return predictions.select(*price_model.EXAMPLE_KEYS, "price", "predicted_price")


def predicted_yearly_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    scenarios: Scenarios = None,
    target_year: int = MODEL_TARGET_YEAR,
    model_years: Sequence[int] | None = None,
) -> DataFrame:
    """Predict each region's mean price for every weather scenario, simulated or not.

    The model is trained on all hours priced by the market model, including price spikes. It scores
    the scenarios in ``capacity_factors`` and, if that table exists, in ``unrun_factors``.
    ``model_years`` defaults to every modelled year.
    """
    model = price_model.fit_price_model(
        _build_training_examples(StudyData(spark, data_dir), target_year)
    )
    study = StudyData(spark, data_dir, scenarios)
    profiles = study.region_profiles(target_year)
    if files.exists(spark, f"{data_dir}/unrun_factors.parquet"):
        unrun_study = replace(study, factor_table="unrun_factors")
        profiles = profiles.unionByName(unrun_study.region_profiles(target_year))
    return price_model.predict_yearly_prices(
        model, price_model.build_weather_features(profiles), model_years
    )


def _build_training_examples(study: StudyData, target_year: int) -> DataFrame:
    features = price_model.build_weather_features(study.region_profiles(target_year))
    results = study.table("region_results")
    regions = study.table("market_regions")
    return materialize(price_model.build_training_examples(results, regions, features))
