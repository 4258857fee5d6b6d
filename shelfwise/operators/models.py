"""Customer and revenue models built on Spark MLlib and Spark aggregates.

* ``rfm_kmeans_clusters``: k-means on standardised recency, frequency and
  monetary value.
* ``monthly_revenue_forecast``: per-category linear trend plus a monthly
  seasonal offset, extrapolated twelve months.
* ``repeat_purchase_propensity``: logistic regression of "buys again within
  90 days" on purchase-history features, trained on a time split.

Training runs distributed in MLlib; only model parameters (a few numbers per
cluster, category or feature) reach the driver.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.ranking import ntile
from shelfwise.plans.checkpoints import scratch_folder

RFM_FEATURES = ["recency_days", "frequency", "monetary_value"]


def standardise(df: DataFrame, columns: list[str]) -> tuple[DataFrame, dict]:
    """Columns as z-scores (population deviation); a constant column is only centred."""
    stats = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in columns],
                   *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in columns]).first()
    out = df
    for c in columns:
        mean, sd = stats[f"m_{c}"] or 0.0, stats[f"s_{c}"] or 0.0
        scale = sd if sd and sd > 0 else 1.0
        out = out.withColumn(f"z_{c}", (F.col(c).cast("double") - F.lit(mean)) / F.lit(scale))
    return out, {c: (stats[f"m_{c}"], stats[f"s_{c}"]) for c in columns}


def rfm_kmeans_clusters(metrics: DataFrame, k: int = 5, seed: int = 42,
                        max_rounds: int = 50) -> DataFrame:
    """Cluster customers on standardised RFM; each row gets its cluster and distance to it.

    Iteration stops when no centre moves (tolerance 0) or after
    ``max_rounds``; ties go to the lower cluster number.
    """
    rows = metrics.filter(F.col("customer_id").isNotNull() & F.col("recency_days").isNotNull())
    z, _ = standardise(rows, RFM_FEATURES)
    zcols = [f"z_{c}" for c in RFM_FEATURES]
    features = VectorAssembler(inputCols=zcols, outputCol="features").transform(z)
    model = KMeans(k=k, seed=seed, maxIter=max_rounds, tol=0.0, featuresCol="features",
                   predictionCol="cluster").fit(features)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    assigned = model.transform(features)
    sq = F.lit(0.0)
    for i, c in enumerate(zcols):
        centre_i = F.element_at(F.array(*[F.lit(ctr[i]) for ctr in centres]), F.col("cluster") + 1)
        sq = sq + F.pow(F.col(c) - centre_i, 2)
    return assigned.select("customer_id", F.col("cluster").cast("int"),
                           F.sqrt(sq).alias("distance"))


def monthly_revenue_forecast(fact: DataFrame, horizon: int = 12) -> DataFrame:
    """Next ``horizon`` months of revenue per category: trend plus monthly seasonality.

    Per category, revenue by month index t is fitted as a + b·t by least
    squares (Spark's regression aggregates); the seasonal offset of a
    calendar month is the mean residual of that month. Forecasts are the
    trend extended past the latest month with sales plus the month's offset;
    the fit runs on one small row per category and month.
    """
    monthly = fact.filter(F.col("transaction_date").isNotNull()).groupBy(
        "category", "year", "month").agg(F.sum("total_amount").cast("double").alias("revenue")) \
        .withColumn("t", (F.col("year") * 12 + F.col("month") - 1).cast("double"))
    fit = monthly.groupBy("category").agg(
        F.regr_slope("revenue", "t").alias("slope"),
        F.regr_intercept("revenue", "t").alias("intercept"),
        F.avg("revenue").alias("mean_revenue"),
        F.max("t").alias("last_t"),
        F.count(F.lit(1)).alias("months_observed"))
    fit = fit.withColumns({
        "slope": F.coalesce("slope", F.lit(0.0)),
        "intercept": F.coalesce("intercept", F.col("mean_revenue")),
    })
    # Sales of unknown products have no category; they form one of their own.
    lines = fit.select(F.col("category").alias("_of"), "slope", "intercept")
    residual = monthly.join(lines, F.col("category").eqNullSafe(F.col("_of")), "left") \
        .withColumn("resid", F.col("revenue") - (F.col("intercept") + F.col("slope") * F.col("t")))
    season = residual.groupBy("category", "month").agg(F.avg("resid").alias("seasonal"))
    # Every category is forecast for the same months: those after the latest month of any.
    latest = F.max("last_t").over(Window.partitionBy())
    future = fit.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon)))) \
        .withColumn("t", latest + F.col("step")) \
        .withColumn("year", F.floor(F.col("t") / 12).cast("int")) \
        .withColumn("month", (F.col("t") % 12 + 1).cast("int"))
    season = season.select(F.col("category").alias("_of"), F.col("month").alias("_month"), "seasonal")
    out = future.join(season, F.col("category").eqNullSafe(F.col("_of")) & (F.col("month") == F.col("_month")),
                      "left").withColumn(
        "trend", F.col("intercept") + F.col("slope") * F.col("t"))
    return out.select(
        "category",
        F.format_string("%04d-%02d", F.col("year"), F.col("month")).alias("year_month"),
        "step",
        F.round(F.col("trend"), 2).cast("decimal(18,2)").alias("trend_revenue"),
        F.round(F.coalesce("seasonal", F.lit(0.0)), 2).cast("decimal(18,2)").alias("seasonal_offset"),
        F.round(F.col("trend") + F.coalesce("seasonal", F.lit(0.0)), 2).cast("decimal(18,2)")
        .alias("forecast_revenue"),
        "months_observed",
    ).orderBy(F.asc_nulls_first("category"), "step")


PROPENSITY_FEATURES = ["recency_days", "frequency", "monetary_value", "tenure_days",
                       "mean_gap_days", "active_months"]


def purchase_features(tx: DataFrame, as_of) -> DataFrame:
    """Per customer, history up to ``as_of`` (a date column or literal): features of
    recency, frequency, value, tenure, mean gap between purchases and active months."""
    hist = tx.filter(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull()
                     & (F.col("transaction_date") <= as_of))
    agg = hist.groupBy("customer_id").agg(
        F.min("transaction_date").alias("_first"), F.max("transaction_date").alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("total_amount").cast("double").alias("monetary_value"),
        F.count_distinct(F.date_trunc("month", F.col("transaction_date"))).alias("active_months"))
    return agg.select(
        "customer_id",
        F.datediff(as_of, F.col("_last")).cast("double").alias("recency_days"),
        F.col("frequency").cast("double").alias("frequency"), "monetary_value",
        F.datediff(as_of, F.col("_first")).cast("double").alias("tenure_days"),
        (F.datediff(F.col("_last"), F.col("_first")) /
         F.greatest(F.col("frequency") - 1, F.lit(1))).cast("double").alias("mean_gap_days"),
        F.col("active_months").cast("double").alias("active_months"))


def _training_set(tx: DataFrame, horizon_days: int) -> tuple[DataFrame, object]:
    end = tx.agg(F.max("transaction_date")).first()[0]
    cutoff = F.date_sub(F.lit(end), horizon_days)
    feats = purchase_features(tx, cutoff)
    later = tx.filter((F.col("transaction_date") > cutoff) & F.col("customer_id").isNotNull()) \
        .select("customer_id").distinct().withColumn("label", F.lit(1.0))
    labelled = feats.join(later, "customer_id", "left").withColumn(
        "label", F.coalesce("label", F.lit(0.0)))
    return labelled, end


def propensity_pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=PROPENSITY_FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ])


def fit_propensity(labelled: DataFrame) -> PipelineModel:
    """The propensity model, stored and loaded again.

    A model fresh from training holds its summary and with it the session,
    which can't be sent to tasks once the session has observed a metric.
    """
    path = scratch_folder(labelled.sparkSession, "propensity-model")
    propensity_pipeline().fit(labelled).write().save(path)
    return PipelineModel.load(path)


def repeat_purchase_propensity(tx: DataFrame, customers: DataFrame,
                               horizon_days: int = 90) -> DataFrame:
    """Probability that each customer buys again within ``horizon_days``.

    Training: features from history up to ``horizon_days`` before the last
    sale date, labelled by whether the customer bought in the window after.
    Scoring: features from the whole history; propensity_decile 1 holds the
    tenth of scored customers most likely to return. Customers of the master
    without purchases get null scores.
    """
    labelled, end = _training_set(tx, horizon_days)
    model = fit_propensity(labelled)
    current = purchase_features(tx, F.lit(end))
    scored = model.transform(current).select(
        "customer_id", F.col("recency_days").cast("int"), F.col("frequency").cast("long"),
        F.round("monetary_value", 2).cast("decimal(18,2)").alias("monetary_value"),
        vector_to_array("probability")[1].alias("propensity"))
    scored = ntile(scored, [F.desc("propensity"), F.asc("customer_id")], 10, "propensity_decile")
    base = customers.select("customer_id").filter(F.col("customer_id").isNotNull())
    return base.join(scored, "customer_id", "left")


def holdout_auc(tx: DataFrame, horizon_days: int = 90, seed: int = 42) -> float:
    """Area under the ROC curve of the propensity model on a held-out 30% of customers."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    labelled, _ = _training_set(tx, horizon_days)
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("customer_id")), F.lit(10))
    train, test = labelled.filter(bucket >= 3), labelled.filter(bucket < 3)
    model = fit_propensity(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    return float(auc) if not math.isnan(auc) else 0.5
