"""Learned views of notices: authority outcome profiles, adoption and
notice-length models (Spark ML, trained and scored on the cluster)."""

from __future__ import annotations

import math

from pyspark.ml import Model, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import Evaluator, MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pawledger.functions.text import compact_date, contains_any
from pawledger.operators.classify import age_band, mixed_flag, trait_class
from pawledger.plans.notices import cleaned
from pawledger.sources.storage import materialize
from pawledger.sources.tables import read_table
from pawledger.vocabulary import ADOPTION, CLOSED, EUTHANASIA, NATURAL_DEATH, RETURNED

SEED = 42
# Strengths of regularisation to choose from. Where the features say nothing
# about the length of a notice, the strongest keeps predictions next to the mean.
ADOPTION_PENALTIES = (0.1, 1.0, 10.0)
STAY_PENALTIES = (0.1, 10.0, 1e3, 1e6)
CATEGORICAL = ("upKindNm", "is_mixed", "age_group", "detailed_trait", "province", "sexCd", "neuterYn")
NUMERIC = ("age_years", "weight_kg")
MISSING = ("age_missing", "weight_missing")


def outcome_profiles(clean: DataFrame) -> DataFrame:
    """Per authority: notices and the shares (0-1) of the four outcomes."""
    words = {"adoption_share": ADOPTION, "euthanasia_share": EUTHANASIA, "return_share": RETURNED,
             "natural_death_share": NATURAL_DEATH}
    agg = clean.groupBy("orgNm").agg(F.count(F.lit(1)).alias("total_cases"),
                                     *[F.count_if(contains_any("processState", [w])).alias(n) for n, w in words.items()])
    return agg.select("orgNm", "total_cases", *[(F.col(n) / F.col("total_cases")).alias(n) for n in words])


def outcome_clusters_of(clean: DataFrame, k: int = 4) -> DataFrame:
    """Authorities grouped by k-means on their outcome shares."""
    profiles = materialize(outcome_profiles(clean), "profiles")
    shares = ["adoption_share", "euthanasia_share", "return_share", "natural_death_share"]
    model = Pipeline(stages=[VectorAssembler(inputCols=shares, outputCol="features"),
                             KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="cluster")]).fit(profiles)
    return model.transform(profiles).select("orgNm", "total_cases", *shares, F.col("cluster").cast("int"))


def authority_outcome_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Authorities grouped by their outcome shares (k-means)."""
    return outcome_clusters_of(cleaned(spark, source_dir))


def notice_features(clean: DataFrame) -> DataFrame:
    """Model inputs of a cleaned notice: species, breed type, age, weight,
    trait class, province, sex and neutering. An age counts as missing when
    the birth year is missing or follows the find."""
    age = F.when(F.col("birthYear") > 0, F.when(F.col("calculated_age") >= 0, F.col("calculated_age")))
    return clean.select(
        "desertionNo", "processState", "stay_days",
        *[F.coalesce(F.col(c), F.lit("NULL")).alias(c) for c in ("upKindNm", "sexCd", "neuterYn")],
        F.coalesce(F.split_part(F.trim("orgNm"), F.lit(" "), F.lit(1)), F.lit("NULL")).alias("province"),
        mixed_flag().alias("is_mixed"), age_band().alias("age_group"), trait_class().alias("detailed_trait"),
        # Logarithms keep a few absurd ages and weights from ruling the fit.
        F.log1p(age.cast("double")).alias("age_years"), F.log1p(F.col("cleaned_weight").cast("double")).alias("weight_kg"),
        age.isNull().cast("double").alias("age_missing"), F.col("cleaned_weight").isNull().cast("double").alias("weight_missing"))


def _feature_stages() -> list:
    idx = [f"{c}_idx" for c in CATEGORICAL]
    vec = [f"{c}_vec" for c in CATEGORICAL]
    return [
        StringIndexer(inputCols=list(CATEGORICAL), outputCols=idx, handleInvalid="keep"),
        OneHotEncoder(inputCols=idx, outputCols=vec, handleInvalid="keep"),
        Imputer(inputCols=list(NUMERIC), outputCols=[f"{c}_f" for c in NUMERIC], strategy="median"),
        VectorAssembler(inputCols=[*vec, *[f"{c}_f" for c in NUMERIC], *MISSING], outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=False),
    ]


def held_out(df: DataFrame) -> Column:
    """The held-out notices: ids ending in 0 or 1."""
    return F.col("desertionNo").rlike("[01]$")


def _featurized(train: DataFrame, test: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Fits the feature stages on the training rows (no label is used) and
    writes both sides' feature vectors once, because fitting reads them many times."""
    stages = Pipeline(stages=_feature_stages()).fit(train)
    keep = ["desertionNo", "label", "features"]
    return (materialize(stages.transform(train).select(*keep), f"{name}-train"),
            materialize(stages.transform(test).select(*keep), f"{name}-test"))


def _fit(estimator: LogisticRegression | LinearRegression, evaluator: Evaluator, train: DataFrame,
         penalties: tuple[float, ...]) -> Model:
    """``estimator`` fitted on ``train`` with the strongest regularisation
    whose error, over three folds, is within one standard error of the least."""
    grid = ParamGridBuilder().addGrid(estimator.regParam, penalties).build()
    folds = CrossValidator(estimator=estimator, estimatorParamMaps=grid, evaluator=evaluator, numFolds=3, seed=SEED,
                           parallelism=4).fit(train)
    errors = list(zip(folds.avgMetrics, folds.stdMetrics))
    least, spread = min(errors)
    strongest = max(p for p, (error, _) in zip(penalties, errors) if error <= least + spread / 3 ** 0.5)
    return estimator.copy({estimator.regParam: strongest}).fit(train)


def adoption_model_of(clean: DataFrame) -> DataFrame:
    """Probability of adoption for held-out closed notices, from a
    regularised logistic regression on the others."""
    data = (notice_features(clean).where(contains_any("processState", [CLOSED]))
            .withColumn("label", contains_any("processState", [ADOPTION]).cast("double")))
    train, test = _featurized(data.where(~held_out(data) | F.col("desertionNo").isNull()),
                              data.where(held_out(data)), "adoption")
    model = _fit(LogisticRegression(featuresCol="features", labelCol="label", maxIter=50),
                 MulticlassClassificationEvaluator(labelCol="label", metricName="logLoss"), train, ADOPTION_PENALTIES)
    return model.transform(test).select("desertionNo", vector_to_array("probability")[1].alias("p_adoption"))


def adoption_factor_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Adoption probability of held-out closed notices."""
    return adoption_model_of(cleaned(spark, source_dir))


def stay_model_of(clean: DataFrame) -> DataFrame:
    """Predicted notice length of held-out notices, from a regularised
    linear regression on the others."""
    data = notice_features(clean).withColumn("label", F.col("stay_days").cast("double"))
    train, test = _featurized(data.where(~held_out(data) | F.col("desertionNo").isNull()),
                              data.where(held_out(data)), "stay")
    model = _fit(LinearRegression(featuresCol="features", labelCol="label", elasticNetParam=0.0),
                 RegressionEvaluator(labelCol="label", metricName="rmse"), train, STAY_PENALTIES)
    return model.transform(test).select(
        "desertionNo", F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_stay_days"))


def stay_duration_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted notice length of held-out notices."""
    return stay_model_of(cleaned(spark, source_dir))


SEASON = ("year_sin", "year_cos", "half_sin", "half_cos", "holiday", "vacation")


def finds_forecast_of(clean: DataFrame, calendar: DataFrame, days: int = 28) -> DataFrame:
    """Expected finds per species on each of the last ``days`` calendar days,
    learned from the days before: a Poisson regression of the daily counts on
    the season, holidays and vacation, around each species' daily mean."""
    last = F.date_sub(F.max("day"), days)
    start, end, cut = calendar.agg(F.min("day"), F.max("day"), last).first()
    if start is None or cut < start:
        return clean.sparkSession.createDataFrame([], "day date, upKindNm string, predicted_found double")
    finds = clean.where("upKindNm is not null").groupBy("upKindNm", compact_date("happenDt").alias("day")).agg(
        F.count(F.lit(1)).alias("n")).where(F.col("day").between(start, cut))
    angle = F.dayofyear("day") * F.lit(2 * math.pi / 365.25)
    season = calendar.select("day", F.sin(angle).alias("year_sin"), F.cos(angle).alias("year_cos"), F.sin(2 * angle).alias("half_sin"),
                             F.cos(2 * angle).alias("half_cos"), F.col("is_holiday").cast("double").alias("holiday"),
                             F.col("is_vacation").cast("double").alias("vacation"))
    # One row for each species and calendar day.
    n_days = calendar.where(F.col("day") <= F.lit(cut)).count()
    per_day = finds.groupBy(F.col("upKindNm").alias("species")).agg((F.log(F.sum("n") / F.lit(n_days))).alias("mean_log")).withColumn(
        "day", F.explode(F.sequence(F.lit(start), F.lit(end)))).join(season, "day")
    counted = per_day.join(finds.withColumnRenamed("day", "_day"), (F.col("species") == F.col("upKindNm")) & (F.col("day") == F.col("_day")), "left")
    rows = materialize(VectorAssembler(inputCols=list(SEASON), outputCol="features").transform(counted.select(
        "day", "species", "mean_log", *SEASON, F.coalesce("n", F.lit(0)).cast("double").alias("n"))), "finds")
    train, test = rows.where(F.col("day") <= F.lit(cut)), rows.where(F.col("day") > F.lit(cut))
    if train.isEmpty():
        return test.select("day", F.col("species").alias("upKindNm"), F.lit(0.0).alias("predicted_found"))
    model = GeneralizedLinearRegression(family="poisson", link="log", labelCol="n", offsetCol="mean_log", regParam=0.01).fit(train)
    return model.transform(test).select("day", F.col("species").alias("upKindNm"), F.col("prediction").alias("predicted_found"))


def daily_finds_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many animals of each species to expect on each day of the last four calendar weeks."""
    return finds_forecast_of(cleaned(spark, source_dir), read_table(spark, source_dir, "calendar_days"))
