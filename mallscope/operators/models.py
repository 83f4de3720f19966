"""Statistical models over store and mall tables: drivers of sales, predictions and k-means segments.

The OLS fit accumulates the normal equations ``X'X`` and ``X'y`` with one
distributed aggregate (each task sums its rows' outer products), so only a
p x p matrix reaches the driver, where it is solved; residual statistics are
a second distributed pass with the coefficients as literals.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mallscope.operators.common import attach_single_row
from mallscope.session import ensure_checkpoint_dir


def ols_report(df: DataFrame, y: str, terms: list[str], labels: dict[str, str] | None = None) -> DataFrame:
    """Ordinary least squares of ``y`` on an intercept and ``terms`` (rows with NULLs dropped).

    Returns one row per term (``intercept`` first): coefficient, standardized
    coefficient (``coef * sd(term) / sd(y)``, NULL for the intercept), and on
    every row n, rmse and r2.  When the design matrix is rank deficient the
    coefficients, and the fit statistics that depend on them, are NULL.
    ``labels`` names terms in the report.
    """
    spark = df.sparkSession
    rows = df.select(F.col(y).cast("double").alias("__y"), *[F.col(t).cast("double").alias(t) for t in terms]).dropna()
    cols = [F.lit(1.0)] + [F.col(t) for t in terms]
    p = len(cols)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(p):
        aggs.append(F.sum(cols[i] * F.col("__y")).alias(f"xy_{i}"))
        for j in range(i, p):
            aggs.append(F.sum(cols[i] * cols[j]).alias(f"xx_{i}_{j}"))
    aggs += [F.stddev_samp(t).alias(f"sd_{t}") for t in terms]
    aggs += [F.stddev_samp("__y").alias("sd_y"), F.avg("__y").alias("mean_y")]
    acc = rows.agg(*aggs).first()
    n = int(acc["n"])
    names = ["intercept", *[(labels or {}).get(t, t) for t in terms]]
    coef = None
    if n > 0:
        xtx = np.zeros((p, p))
        xty = np.zeros(p)
        for i in range(p):
            xty[i] = acc[f"xy_{i}"] or 0.0
            for j in range(i, p):
                xtx[i, j] = xtx[j, i] = acc[f"xx_{i}_{j}"] or 0.0
        if np.linalg.matrix_rank(xtx) == p:
            coef = np.linalg.solve(xtx, xty)
    rmse = r2 = None
    if coef is not None:
        fitted = F.lit(float(coef[0]))
        for c, t in zip(coef[1:], terms):
            fitted = fitted + F.lit(float(c)) * F.col(t)
        fit = rows.agg(
            F.sum((F.col("__y") - fitted) ** 2).alias("sse"),
            F.sum((F.col("__y") - F.lit(acc["mean_y"])) ** 2).alias("sst"),
        ).first()
        rmse = math.sqrt(fit["sse"] / n)
        r2 = 1.0 - fit["sse"] / fit["sst"] if fit["sst"] else None
    out = []
    for i, name in enumerate(names):
        c = float(coef[i]) if coef is not None else None
        std = None
        if c is not None and i > 0:
            sd_t, sd_y = acc[f"sd_{terms[i - 1]}"], acc["sd_y"]
            std = c * sd_t / sd_y if sd_t is not None and sd_y else None
        out.append((name, c, std, n, rmse, r2))
    schema = T.StructType(
        [
            T.StructField("term", T.StringType()),
            T.StructField("coefficient", T.DoubleType()),
            T.StructField("standardized", T.DoubleType()),
            T.StructField("n", T.LongType()),
            T.StructField("rmse", T.DoubleType()),
            T.StructField("r2", T.DoubleType()),
        ]
    )
    return spark.createDataFrame(out, schema)


def kmeans_segments(df: DataFrame, keys: list[str], features: list[str], k: int, seed: int = 7) -> DataFrame:
    """Cluster rows into ``k`` segments on standardised features.

    Missing feature values are replaced by the feature mean (0 after
    standardising), so every row gets a segment.  MLlib's k-means|| runs
    distributed over the checkpointed feature table; the output keeps the
    keys, the raw features and ``segment``.
    """
    # k-means passes over its input many times: materialise the (small)
    # feature table once in the shared checkpoint folder.
    ensure_checkpoint_dir(df.sparkSession)
    casted = df.select(*keys, *[F.col(f).cast("double").alias(f) for f in features]).checkpoint(eager=True)
    imputed_cols = [f"__i_{f}" for f in features]
    imputer = Imputer(inputCols=features, outputCols=imputed_cols, strategy="mean")
    model_in = imputer.fit(casted).transform(casted)
    model_in = model_in.select(
        *keys, *features, *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in imputed_cols]
    )
    assembled = VectorAssembler(inputCols=imputed_cols, outputCol="__raw").transform(model_in)
    scaled = StandardScaler(inputCol="__raw", outputCol="__features", withMean=True, withStd=True).fit(assembled).transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="__features", predictionCol="segment").fit(scaled)
    return model.transform(scaled).select(*keys, *features, F.col("segment").cast("int").alias("segment"))


def predict_sales(stores: DataFrame, holdout: int = 5, penalty: float = 0.1) -> DataFrame:
    """Predict sales per m2 for stores that report none, and for known stores held out as a check.

    ``stores`` is the output of :func:`mallscope.operators.features.store_features`;
    rows without a currency are left out.  Known stores whose code is divisible
    by ``holdout`` don't train.  The model is a ridge regression of how far a
    store's log sales lie from the training mean of its currency, on size,
    traffic, engagement, network and category; predictions stay within the
    range of the training stores.  Without training stores they are NULL.
    """
    size = [F.log1p(F.greatest(F.coalesce(c, F.lit(0)), F.lit(0)).cast("double")).alias(f"x_{c}")
            for c in ("gla", "daily_people_in", "capture_rate", "dwell_time", "degree", "rivals")]
    score = F.least(F.greatest(F.coalesce("sri_score", F.lit(0.0)), F.lit(0.0)), F.lit(100.0)).alias("x_sri_score")
    labels = [F.coalesce(c, F.lit("(none)")).alias(f"c_{c}") for c in ("bl1_label", "bl3_label")]
    known = F.coalesce(F.col("sales_per_sqm") > 0, F.lit(False))
    rows = stores.where(F.col("cur_code").isNotNull()).select(
        "mall_id", "store_code", F.upper(F.trim("cur_code")).alias("cur_code"),
        (known & (F.col("store_code") % holdout == 0)).alias("held_out"),
        (known & (F.col("store_code") % holdout != 0)).alias("trains"),
        F.when(known, F.col("sales_per_sqm")).alias("actual"),
        *size, score, *labels,
    )
    train = rows.where("trains").withColumn("y", F.log("actual"))
    result = ["mall_id", "store_code", "held_out", F.when(F.col("held_out"), F.col("actual")).alias("actual")]
    if train.isEmpty():
        return rows.select(*result, F.lit(None).cast("double").alias("predicted"))

    means = train.groupBy("cur_code").agg(F.avg("y").alias("currency_mean"))
    based = attach_single_row(rows.join(means, "cur_code", "left"), train.agg(F.avg("y").alias("mean")))
    based = based.withColumn("base", F.coalesce("currency_mean", "mean"))
    fitted = based.where("trains").withColumn("y", F.log("actual") - F.col("base"))
    numbers = [c for c in rows.columns if c.startswith("x_")]
    codes = [c for c in rows.columns if c.startswith("c_")]
    model = Pipeline(
        stages=[
            StringIndexer(inputCols=codes, outputCols=[f"i{c}" for c in codes], handleInvalid="keep"),
            OneHotEncoder(inputCols=[f"i{c}" for c in codes], outputCols=[f"o{c}" for c in codes]),
            VectorAssembler(inputCols=[*numbers, *[f"o{c}" for c in codes]], outputCol="features"),
            LinearRegression(labelCol="y", regParam=penalty, predictionCol="offset"),
        ]
    ).fit(fitted)
    spread = fitted.agg(F.min("y").alias("lowest"), F.max("y").alias("highest"))
    predicted = attach_single_row(model.transform(based.where("not trains")), spread)
    offset = F.least(F.greatest("offset", "lowest"), F.col("highest"))
    return predicted.select(*result, F.exp(F.col("base") + offset).alias("predicted"))


#: Features of :func:`driver_importance`: numbers, and labels that stand for the sales usual under them.
NUMBERS = ("gla", "daily_people_in", "capture_rate", "dwell_time", "sri_score", "degree", "rivals")
CODES = ("bl1_label", "bl2_label", "cur_code")


def driver_importance(
    stores: DataFrame, controls: Mapping[str, Column] | None = None, holdout: int = 5, shuffles: int = 10, seed: int = 7
) -> DataFrame:
    """``(feature, importance, error, held_out)``: how much worse sales predictions get when a feature loses its meaning.

    ``stores`` is the output of :func:`mallscope.operators.features.store_features`;
    stores with a currency and sales count.  Those whose code is divisible by
    ``holdout`` are held out.  A random forest learns the log of sales per m2 from the
    others; a label counts as the mean log sales of its training stores, drawn
    towards the overall mean where they are few.  ``error`` is the root mean
    square error over the held-out stores, ``importance`` its mean rise when a
    feature's values are shuffled among them.  ``controls`` adds features by
    name, such as one without meaning, whose importance shows the noise.

    All shuffles are predicted in one pass over the held-out stores.  Very
    many of them are shuffled in random parts of about 100,000.  Without training
    or held-out stores, importance and error are NULL.
    """
    ensure_checkpoint_dir(stores.sparkSession)
    controls = controls or {}
    names = [*NUMBERS, *CODES, *controls]
    known = stores.where((F.col("sales_per_sqm") > 0) & F.col("cur_code").isNotNull()).select(
        "mall_id", "store_code",
        F.log("sales_per_sqm").alias("y"),
        (F.col("store_code") % holdout == 0).alias("held_out"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMBERS],
        *[F.coalesce(F.upper(F.trim(c)) if c == "cur_code" else F.col(c), F.lit("")).alias(c) for c in CODES],
        *[F.coalesce(c.cast("double"), F.lit(0.0)).alias(name) for name, c in controls.items()],
    ).checkpoint()
    train = known.where("not held_out")
    usual = train.agg(F.avg("y").alias("usual"))
    for code in CODES:
        means = train.groupBy(code).agg(F.sum("y").alias("s"), F.count("y").alias("n"))
        drawn = attach_single_row(means, usual).select(code, ((F.col("s") + 5 * F.col("usual")) / (F.col("n") + 5)).alias("mean"))
        known = attach_single_row(known.join(drawn, code, "left"), usual).withColumn(code, F.coalesce("mean", "usual")).drop("mean", "usual")
    rows = known.select("mall_id", "store_code", "y", "held_out", F.array(*names).alias("x")).checkpoint()
    trained, held = rows.agg(F.count_if(~F.col("held_out")), F.count_if("held_out")).first()
    schema = "feature string, importance double, error double, held_out long"
    if not trained or not held:
        return stores.sparkSession.createDataFrame([(name, None, None, held) for name in names], schema)

    forest = RandomForestRegressor(labelCol="y", numTrees=100, maxDepth=10, minInstancesPerNode=3, featureSubsetStrategy="0.7", seed=seed)
    model = forest.fit(rows.where("not held_out").select("y", array_to_vector("x").alias("features")))
    part = F.pmod(F.xxhash64("shuffle", "store_code", "mall_id"), F.lit(1 + held // 100_000))
    order = Window.partitionBy("shuffle", part).orderBy(F.xxhash64("store_code", "shuffle", "mall_id"), "store_code", "mall_id")
    # In a random order, each store takes the value of the next one, and the last one that of the first.
    given = F.coalesce(F.lead("x").over(order), F.first("x").over(order))
    repeated = rows.where("held_out").withColumn("shuffle", F.explode(F.sequence(F.lit(1), F.lit(shuffles))))
    each = repeated.withColumn("given", given).withColumn("place", F.explode(F.sequence(F.lit(-1), F.lit(len(names) - 1))))
    mixed = F.transform("x", lambda v, i: F.when(i == F.col("place"), F.get("given", i)).otherwise(v))
    predicted = model.transform(each.select("shuffle", "place", "y", array_to_vector(mixed).alias("features")))
    errors = predicted.groupBy("place", "shuffle").agg(F.sqrt(F.avg((F.col("prediction") - F.col("y")) ** 2)).alias("error"))
    found = errors.groupBy("place").agg(F.avg("error").alias("shuffled"))
    plain = found.where("place = -1").select(F.col("shuffled").alias("error"))
    name = F.get(F.array(*[F.lit(n) for n in names]), F.col("place"))
    return found.where("place >= 0").crossJoin(F.broadcast(plain)).select(  # one row
        name.alias("feature"), (F.col("shuffled") - F.col("error")).alias("importance"), "error", F.lit(held).cast("long").alias("held_out")
    )
