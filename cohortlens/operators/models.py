"""Models fitted with Spark MLlib over sample-level rows.

MLlib fits distribute the per-iteration sums over the executors; only the
model (a handful of coefficients or cluster centres) comes back to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def complete_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rows whose features are all neither NULL nor NaN."""
    cond = F.lit(True)
    for c in features:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return df.where(cond)


def logistic_fit(df: DataFrame, features: Sequence[str], label: str, max_iter: int = 100,
                 tol: float = 1e-12) -> tuple[float, list[float]]:
    """Unpenalised maximum-likelihood logistic regression (intercept, coefficients).

    Fitted by iteratively reweighted least squares, which converges to the
    exact maximum for a well-posed problem.
    """
    assembled = VectorAssembler(inputCols=list(features), outputCol="_features").transform(
        df.select(*features, F.col(label).cast("double").alias("_label"))
    )
    glm = GeneralizedLinearRegression(
        family="binomial", link="logit", featuresCol="_features", labelCol="_label",
        fitIntercept=True, regParam=0.0, maxIter=max_iter, tol=tol,
    )
    model = glm.fit(assembled)
    return float(model.intercept), [float(v) for v in model.coefficients]


def kmeans_assign(df: DataFrame, features: Sequence[str], k: int = 4, seed: int = 7,
                  max_iter: int = 50) -> DataFrame:
    """Assign each row to one of ``k`` k-means clusters of ``features`` (column ``cluster``)."""
    assembled = VectorAssembler(inputCols=list(features), outputCol="_features").transform(df)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_features", predictionCol="cluster",
                   initMode="k-means||").fit(assembled)
    return model.transform(assembled).drop("_features").withColumn("cluster", F.col("cluster").cast("int"))
