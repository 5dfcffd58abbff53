"""The one-feature logistic transit detector: training and scoring.

A detector is four numbers: the training flux ``mean`` and ``scale`` and the
logistic ``coef`` and ``intercept``. Scoring reads them once on the driver and
applies them as literals, so scoring is a projection inside whole-stage code
generation with no join. Training aggregates over the cluster (MLlib).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starflux.operators import ranking

DEFAULT_MODEL_ID = "flux-lr-2026a"
DEFAULT_THRESHOLD = 50.0
DETECTED_TEXT = "Exoplanet Detected"
NOT_DETECTED_TEXT = "No Exoplanet Detected"

DETECTOR_SCHEMA = T.StructType([
    T.StructField("model_id", T.StringType(), False),
    T.StructField("mean", T.DoubleType(), True),
    T.StructField("scale", T.DoubleType(), True),
    T.StructField("coef", T.DoubleType(), True),
    T.StructField("intercept", T.DoubleType(), True),
])


@dataclass(frozen=True)
class Detector:
    model_id: str
    mean: float
    scale: float
    coef: float
    intercept: float

    def z(self, flux: Column) -> Column:
        return (flux - F.lit(self.mean)) / F.lit(self.scale)

    def proba(self, flux: Column) -> Column:
        """Logistic probability; saturates to exactly 0 or 1, never NaN."""
        logit = F.lit(self.coef) * self.z(flux) + F.lit(self.intercept)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-logit))

    def to_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.model_id, self.mean, self.scale, self.coef, self.intercept)], DETECTOR_SCHEMA)


def is_complete(df: DataFrame) -> Column:
    return F.col("mean").isNotNull() & F.col("scale").isNotNull() & \
        F.col("coef").isNotNull() & F.col("intercept").isNotNull()


def load_detector(detectors: DataFrame, model_id: str = DEFAULT_MODEL_ID) -> Detector:
    """Fetch one complete detector row by ``model_id``; unknown ids fail."""
    rows = (detectors.where((F.col("model_id") == model_id) & is_complete(detectors))
            .select("mean", "scale", "coef", "intercept").limit(2).collect())
    if not rows:
        raise ValueError(f"unknown or incomplete detector {model_id!r}")
    r = rows[0]
    return Detector(model_id, float(r["mean"]), float(r["scale"]), float(r["coef"]), float(r["intercept"]))


def all_detectors(detectors: DataFrame) -> list[Detector]:
    """Every complete detector (the table holds a handful of models)."""
    rows = detectors.where(is_complete(detectors)).select(
        "model_id", "mean", "scale", "coef", "intercept").collect()
    return [Detector(r["model_id"], float(r["mean"]), float(r["scale"]), float(r["coef"]),
                     float(r["intercept"])) for r in rows]


def scale_flux(clean: DataFrame, det: Detector) -> DataFrame:
    """``z = (flux - mean) / scale`` with the detector's training statistics."""
    return clean.select("upload_id", "seq", det.z(F.col("flux")).alias("z"))


def score_points(clean: DataFrame, det: Detector) -> DataFrame:
    """Per clean point, the probability of being in transit."""
    return clean.select("upload_id", "seq", det.proba(F.col("flux")).alias("proba"))


def verdict(confidence: Column, threshold: float = DEFAULT_THRESHOLD) -> tuple[Column, Column]:
    detected = confidence >= F.lit(threshold)
    text = F.when(detected, F.lit(DETECTED_TEXT)).otherwise(F.lit(NOT_DETECTED_TEXT))
    return detected, text


def detect(clean: DataFrame, det: Detector, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per version: ``100 * mean(proba)`` and the verdict.

    The unrounded confidence is compared with ``threshold``.
    """
    agg = clean.groupBy("upload_id").agg(
        F.max("curve_id").alias("curve_id"),
        (F.avg(det.proba(F.col("flux"))) * 100.0).alias("detection_confidence"))
    detected, text = verdict(F.col("detection_confidence"), threshold)
    return agg.select("upload_id", "curve_id", "detection_confidence",
                      detected.alias("detected"), text.alias("result"))


# ---------------------------------------------------------------- training

def _training_stats(train: DataFrame) -> tuple[int, float, float]:
    row = train.agg(F.count("flux").alias("n"), F.avg("flux").alias("m"),
                    F.stddev_pop("flux").alias("s")).first()
    return int(row["n"]), row["m"], row["s"]


def label_points(train: DataFrame, k: float = 0.75) -> DataFrame:
    """``label = 1`` when ``flux < m - k * (s + 1e-8)`` over the whole training set."""
    n, m, s = _training_stats(train)
    if n == 0:
        raise ValueError("empty training set")
    cut = m - k * (s + 1e-8)
    return train.select("upload_id", "seq", "flux",
                        (F.col("flux") < F.lit(cut)).cast("int").alias("label"))


def fit_scaler(train: DataFrame) -> DataFrame:
    """One row: ``n``, ``mean`` and population ``scale`` (0 becomes 1)."""
    n, m, s = _training_stats(train)
    if n == 0:
        raise ValueError("empty training set")
    scale = 1.0 if s == 0 else s
    spark = train.sparkSession
    return spark.createDataFrame([(n, float(m), float(scale))], "n bigint, mean double, scale double")


def relative_flux(clean: DataFrame) -> DataFrame:
    """Clean points with flux divided by their version's median flux.

    The detector scales flux with one global mean and spread, which only makes
    sense for curves on a common level; raw counts in the thousands would swamp
    those of normalised curves. Where the median is 0, flux stays as it is.
    """
    medians = ranking.exact_median(clean, "upload_id", "flux", "_median")
    level = F.when(F.col("_median") != 0, F.col("_median")).otherwise(1.0)
    return clean.join(medians, "upload_id").withColumn("flux", F.col("flux") / level).drop("_median")


def _newton_sums(data: DataFrame, coef: float, intercept: float, C: float) -> tuple:
    """Loss, gradient and Hessian of the objective at ``(coef, intercept)``, in one pass."""
    y, z = F.col("label"), F.col("z")
    x = F.lit(coef) * z + F.lit(intercept)
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-x))
    w = p * (F.lit(1.0) - p)
    r = data.agg(F.sum(F.log1p(F.exp(-F.abs(x))) + F.greatest(x, F.lit(0.0)) - y * x),
                 F.sum((p - y) * z), F.sum(p - y), F.sum(w * z * z), F.sum(w * z), F.sum(w)).first()
    return (C * r[0] + coef * coef / 2.0, (C * r[1] + coef, C * r[2]),
            (C * r[3] + 1.0, C * r[4], C * r[5]))


def _polish(data: DataFrame, coef: float, intercept: float, C: float, tol: float,
            max_steps: int = 20) -> tuple[float, float]:
    """Newton steps on the exact objective until the step is below ``tol``.

    Started next to the optimum, one or two passes reach machine precision.
    A step that does not lower the objective is halved.
    """
    loss, g, h = _newton_sums(data, coef, intercept, C)
    for _ in range(max_steps):
        det = h[0] * h[2] - h[1] * h[1]
        step_c = (h[2] * g[0] - h[1] * g[1]) / det
        step_i = (h[0] * g[1] - h[1] * g[0]) / det
        if max(abs(step_c), abs(step_i)) <= tol * max(1.0, abs(coef), abs(intercept)):
            return coef - step_c, intercept - step_i
        t = 1.0
        while True:
            new = (coef - t * step_c, intercept - t * step_i)
            new_loss, new_g, new_h = _newton_sums(data, new[0], new[1], C)
            if new_loss <= loss or t < 1e-8:
                break
            t /= 2.0
        (coef, intercept), loss, g, h = new, new_loss, new_g, new_h
    return coef, intercept


def fit_detector(train: DataFrame, model_id: str = "fitted", k: float = 0.75, C: float = 1.0,
                 max_iter: int = 1000, tol: float = 1e-12) -> Detector:
    """Train the detector on ``train`` (clean points with ``flux``, see ``relative_flux``).

    Labels come from ``label_points``; the feature is the flux scaled with the
    training mean and population spread. ``coef`` and ``intercept`` minimise
    ``C * sum(logloss) + coef^2 / 2`` with the intercept not penalised, which
    is MLlib's ``mean(logloss) + regParam / 2 * coef^2`` with
    ``regParam = 1 / (C * n)`` and no internal standardisation. MLlib's L-BFGS
    gets close; Newton steps on the exact objective (one aggregation pass
    each) finish the solve.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    flux = train.select("flux").persist()
    data = None
    try:
        n, m, s = _training_stats(flux)
        if n == 0:
            raise ValueError("empty training set")
        scale = 1.0 if s == 0 else s
        cut = m - k * (s + 1e-8)
        data = flux.select(
            ((F.col("flux") - F.lit(m)) / F.lit(scale)).alias("z"),
            (F.col("flux") < F.lit(cut)).cast("double").alias("label")).persist()
        positives = data.agg(F.sum("label")).first()[0] or 0.0
        if positives == 0 or positives == n:
            raise ValueError("training data has only one label value")
        features = VectorAssembler(inputCols=["z"], outputCol="features").transform(data)
        lr = LogisticRegression(regParam=1.0 / (C * n), elasticNetParam=0.0, standardization=False,
                                fitIntercept=True, maxIter=max_iter, tol=tol)
        model = lr.fit(features)
        coef, intercept = _polish(data, float(model.coefficients[0]), float(model.intercept), C, tol)
    finally:
        if data is not None:
            data.unpersist()
        flux.unpersist()
    return Detector(model_id, float(m), float(scale), float(coef), float(intercept))
