"""Models over the visit history: recovery probability, cost, hospital segments, volume forecast.

All training is distributed: MLlib estimators aggregate gradients or
statistics across partitions, and the volume forecast is a least-squares line
per hospital computed from grouped sums.  Ids are hashed into sparse vectors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions.columns import stay_days
from wardstat.operators.indicators import indicators
from wardstat.operators.totals import paid_visits, single_pass_totals

HOLDOUT_START = dt.date(2026, 7, 1)


#: Places that id values are hashed to; the model has one weight for each.
HASHED_IDS = 1 << 14


def _categorical(names: list[str]) -> list:
    """Ids as one sparse vector of hashed values, so that no list of distinct ids is ever gathered."""
    return [FeatureHasher(inputCols=[f"_{c}_s" for c in names], outputCol="_ids", numFeatures=HASHED_IDS)]


def _visit_features(visits: DataFrame, categorical: list[str]) -> DataFrame:
    # Category labels are never empty: a value is prefixed, a NULL has its own label.
    cols = [
        F.when(F.col(c).isNull(), F.lit("null")).otherwise(F.concat(F.lit("="), F.col(c))).alias(f"_{c}_s")
        for c in categorical
    ]
    return visits.select(
        "*",
        *cols,
        F.log1p(F.greatest(F.coalesce(F.col("allcost").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("_log_cost"),
        stay_days().cast("double").alias("_stay"),
        (F.col("flag") == 1).cast("double").alias("_inpatient"),
    )


def recovery_classifier(
    visits: DataFrame,
    holdout_start: dt.date = HOLDOUT_START,
    categorical: tuple[str, ...] = (),
    reg: float = 0.0,
) -> DataFrame:
    """Probability of recovery for held-out recent visits, from a logistic regression.

    Trained on visits of extracts before ``holdout_start`` (visit types 1 and
    2, recovery 0 or 1).  Features are visit type, log cost and stay length
    (missing stays take the median), plus one-hot encodings of any
    ``categorical`` id columns.  Id columns are off by default: with few
    visits per department or hospital they fit noise and score worse on
    later extracts.  Returns one row per held-out visit row.
    """
    usable = visits.filter(F.col("flag").isin(1, 2) & F.col("isrecovery").isin(0, 1))
    cats = list(categorical)
    data = _visit_features(usable, cats).withColumn("_label", F.col("isrecovery").cast("double"))
    train = data.filter(F.col("batch_date") < F.lit(holdout_start))
    test = data.filter(F.col("batch_date") >= F.lit(holdout_start))
    stages = [Imputer(inputCols=["_stay"], outputCols=["_stay_f"], strategy="median")]
    if cats:
        stages += _categorical(cats)
    stages += [
        VectorAssembler(
            inputCols=["_inpatient", "_log_cost", "_stay_f"] + (["_ids"] if cats else []),
            outputCol="_features",
            handleInvalid="keep",
        ),
        LogisticRegression(featuresCol="_features", labelCol="_label", regParam=reg, maxIter=100),
    ]
    model = Pipeline(stages=stages).fit(train)
    return model.transform(test).select(
        "recordid", "batch_date", vector_to_array("probability")[1].alias("p_recovery")
    )


def cost_regression(visits: DataFrame, holdout_start: dt.date = HOLDOUT_START, reg: float = 0.01) -> DataFrame:
    """Predicted visit cost for held-out recent visits, from a linear model on log cost.

    Features: visit type, stay length, and one-hot hospital, department,
    disease and doctor.  Trained on visits before ``holdout_start`` with a
    positive cost; returns held-out visits with their actual and predicted cost.
    """
    usable = visits.filter(F.col("flag").isin(1, 2) & (F.col("allcost") > 0))
    categorical = ["hospitalid", "departmentid", "diseaseid", "doctorid"]
    data = _visit_features(usable, categorical)
    train = data.filter(F.col("batch_date") < F.lit(holdout_start))
    test = data.filter(F.col("batch_date") >= F.lit(holdout_start))
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=["_stay"], outputCols=["_stay_f"], strategy="median"),
            *_categorical(categorical),
            VectorAssembler(
                inputCols=["_inpatient", "_stay_f"] + ["_ids"],
                outputCol="_features",
                handleInvalid="keep",
            ),
            LinearRegression(featuresCol="_features", labelCol="_log_cost", regParam=reg, solver="l-bfgs", maxIter=100),
        ]
    )
    model = pipeline.fit(train)
    return model.transform(test).select(
        "recordid",
        "batch_date",
        "allcost",
        F.expm1(F.col("prediction")).alias("predicted_cost"),
    )


SEGMENT_FEATURES = [
    "havgcost",
    "havgday",
    "havgreproportion",
    "havgfinproportion",
    "oavgcost",
    "oavgreproportion",
    "oavgfinproportion",
]


def hospital_segments(
    history: DataFrame, visits: DataFrame, payments: DataFrame, k: int = 4, seed: int = 7
) -> DataFrame:
    """Segments of hospitals with similar cost, stay, reimbursement and recovery profiles.

    Each hospital's profile combines its stored totals with the totals of all
    paid source visits; profile ratios are standardised and clustered with
    k-means.  Missing ratios take the mean of the hospitals.
    """
    recent = single_pass_totals(paid_visits(visits, payments)).filter(F.col("hospitalid").isNotNull())
    state = history.select("hospitalid", *[F.col(c).alias("s_" + c) for c in history.columns if c != "hospitalid"])
    both = recent.join(state, "hospitalid", "full_outer")

    def total(m: str):
        return F.coalesce(F.col(m), F.lit(0)) + F.coalesce(F.col("s_" + m), F.lit(0))

    measures = ["hcount", "hcost", "hreimburse", "hrecovery", "hday", "ocount", "ocost", "oreimburse", "orecovery", "oday"]
    combined = both.select("hospitalid", *[total(m).alias(m) for m in measures])
    profile = indicators(combined)
    filled = Imputer(inputCols=SEGMENT_FEATURES, outputCols=[f"_{c}" for c in SEGMENT_FEATURES], strategy="mean")
    pipeline = Pipeline(
        stages=[
            filled,
            VectorAssembler(inputCols=[f"_{c}" for c in SEGMENT_FEATURES], outputCol="_raw", handleInvalid="keep"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(featuresCol="_features", predictionCol="segment", k=k, seed=seed),
        ]
    )
    usable = profile.filter(F.col("hcount") + F.col("ocount") > 0)
    model = pipeline.fit(usable)
    return model.transform(usable).select("hospitalid", F.col("segment").cast("int").alias("segment"), *SEGMENT_FEATURES)


def weekly_volume_forecast(visits: DataFrame, horizon: int = 4, half_life: float = 13.0) -> DataFrame:
    """Visits and cost per hospital for the next ``horizon`` weekly extracts.

    Per hospital, a weighted least-squares line through the weekly visit count
    and cost of all extracts, extrapolated and floored at zero.  A week's
    weight halves every ``half_life`` weeks before the latest extract, so old
    weeks fade but none is cut off.  Weeks without visits count as zero; they
    add nothing to the sums of counts and costs, so only sums over the extract
    dates are needed besides one grouped aggregate per hospital.
    """
    last = visits.agg(F.max("batch_date")).first()[0]
    if last is None:
        return visits.sparkSession.createDataFrame(
            [], "hospitalid string, week date, step int, visits_forecast double, cost_forecast double"
        )
    x = F.datediff("batch_date", F.lit(last)) / 7.0
    weight = F.pow(F.lit(2.0), x / half_life)
    weeks = visits.filter(F.col("batch_date").isNotNull()).select("batch_date").distinct()
    n, sx, sxx = weeks.agg(F.sum(weight), F.sum(weight * x), F.sum(weight * x * x)).first()
    denom = n * sxx - sx * sx
    weekly = visits.filter(F.col("batch_date").isNotNull()).filter(F.col("hospitalid").isNotNull()).groupBy("hospitalid", "batch_date").agg(
        F.count(F.lit(1)).cast("double").alias("v"), F.sum(F.col("allcost").cast("double")).alias("c")
    )
    sums = weekly.groupBy("hospitalid").agg(
        F.sum(weight * F.col("v")).alias("sv"),
        F.sum(weight * x * F.col("v")).alias("sxv"),
        F.sum(weight * F.coalesce("c", F.lit(0.0))).alias("sc"),
        F.sum(weight * x * F.coalesce("c", F.lit(0.0))).alias("sxc"),
    )

    def slope(sy: str, sxy: str):
        return (F.lit(n) * F.col(sxy) - F.lit(sx) * F.col(sy)) / F.lit(denom) if denom > 1e-9 else F.lit(0.0)

    def intercept(sy: str, sxy: str):
        return (F.col(sy) - slope(sy, sxy) * F.lit(sx)) / F.lit(n)

    ahead = sums.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    return ahead.select(
        "hospitalid",
        F.date_add(F.lit(last), F.col("step") * 7).alias("week"),
        F.col("step").cast("int").alias("step"),
        F.greatest(intercept("sv", "sxv") + slope("sv", "sxv") * F.col("step"), F.lit(0.0)).alias("visits_forecast"),
        F.greatest(intercept("sc", "sxc") + slope("sc", "sxc") * F.col("step"), F.lit(0.0)).alias("cost_forecast"),
    )
