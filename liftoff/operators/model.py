"""Launch-success model: learn from earlier launches, score later ones.

Features come from DataFrame aggregates and joins with the rockets table:
the vehicle's listed historical success rate, its age in years since the listed
first flight (young vehicles fail more often), a decade trend, and the era's
success rate over the training rows (shrunk toward the overall training rate so
rare eras do not overfit). A Spark ML logistic regression is trained with
distributed gradient aggregation and applied to the scored rows.

Richer encodings (per-rocket and per-operator rates, payload and capacity) were
tried and generalized worse to later years on small tables, so they are left out.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftoff.functions.numeric import nan_to_null
from liftoff.session import materialize

SPLIT_DATE = "2015-01-01"
# Pseudo-count that shrinks a group's training success rate toward the overall rate.
SMOOTHING = 20.0
# L2 penalty of the logistic regression.
REG_PARAM = 0.01

AGE_FEATURES = ["age_missing", "age_0", "age_1", "age_2", "age_3_5", "age_years"]
FEATURES = ["listed_rate", "listed_missing", *AGE_FEATURES, "decade", "rate_rocket_era"]


def age_features(age: F.Column) -> list[F.Column]:
    """Years since the vehicle's listed first flight, as bins and a clipped count."""
    known = age.isNotNull()
    return [
        (~known).cast("double").alias("age_missing"),
        F.coalesce(age <= 0, F.lit(False)).cast("double").alias("age_0"),
        F.coalesce(age == 1, F.lit(False)).cast("double").alias("age_1"),
        F.coalesce(age == 2, F.lit(False)).cast("double").alias("age_2"),
        F.coalesce((age >= 3) & (age <= 5), F.lit(False)).cast("double").alias("age_3_5"),
        F.coalesce(F.least(F.greatest(age, F.lit(0)), F.lit(15)), F.lit(0)).cast("double").alias("age_years"),
    ]


def _group_rate(train: DataFrame, key: str, prior: F.Column) -> DataFrame:
    """Smoothed training success rate per key value (null key excluded); one row per key."""
    agg = train.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(f"_k_{key}")).agg(
        F.sum("_label").alias("_s"), F.count(F.lit(1)).alias("_n")
    )
    rate = (F.col("_s") + F.lit(SMOOTHING) * prior) / (F.col("_n") + F.lit(SMOOTHING))
    return materialize(agg.select(f"_k_{key}", rate.alias(f"rate_{key}")), f"rates-{key}")


def success_features(launches: DataFrame, rockets: DataFrame, split_date: str = SPLIT_DATE) -> tuple[DataFrame, DataFrame]:
    """(training rows, scored rows), each with a ``features`` vector; training rows carry ``_label``."""
    labelled = launches.where(F.col("date").isNotNull() & F.col("launch_success").isNotNull())
    cut = F.lit(split_date).cast("timestamp_ntz")
    train = labelled.where(F.col("date") < cut).withColumn("_label", F.col("launch_success").cast("double"))
    score = labelled.where(F.col("date") >= cut)

    prior = train.agg(F.avg("_label").alias("p")).select("p").scalar()
    # One row per rocket name, so a name listed twice does not duplicate launches.
    attrs = rockets.groupBy(F.col("rocket").alias("_k_attr")).agg(
        F.avg(nan_to_null(F.col("historical_success_rate"))).alias("_listed"),
        F.min("first_flight").alias("_first_flight"),
    )
    era_rate = _group_rate(train, "rocket_era", prior)

    def featurize(df: DataFrame) -> DataFrame:
        out = df.join(era_rate, df["rocket_era"] == era_rate["_k_rocket_era"], "left")
        out = out.join(attrs, out["rocket"] == attrs["_k_attr"], "left")
        return out.select(
            *df.columns,
            F.coalesce(F.col("_listed"), prior).alias("listed_rate"),
            F.col("_listed").isNull().cast("double").alias("listed_missing"),
            *age_features(F.year("date") - F.col("_first_flight")),
            ((F.year("date") - F.lit(2000)) / F.lit(10.0)).cast("double").alias("decade"),
            F.coalesce(F.col("rate_rocket_era"), prior).alias("rate_rocket_era"),
        )

    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    return assembler.transform(featurize(train)), assembler.transform(featurize(score))


def launch_success_scores(launches: DataFrame, rockets: DataFrame, split_date: str = SPLIT_DATE) -> DataFrame:
    """One row per scored launch row: launch_id and success_probability in [0, 1]."""
    train, score = success_features(launches, rockets, split_date)
    model = LogisticRegression(featuresCol="features", labelCol="_label", maxIter=100, regParam=REG_PARAM).fit(train)
    return model.transform(score).select(
        "launch_id", vector_to_array("probability")[1].alias("success_probability")
    )
