"""Models over the typed listing table: geographic clusters and an asking
price model. Both train with Spark ML on distributed data; only model
parameters (cluster centres, trees) reach the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.sources import tables


def latest_source_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per zpid: its row with the greatest non-null event time."""
    latest = df.where(F.col("event_time").isNotNull()).groupBy("zpid").agg(
        F.max(F.struct("event_time", *[c for c in columns if c not in ("zpid", "event_time")])).alias("_r"))
    return latest.select("zpid", "_r.*")


def _nearest(centres: list[tuple[float, float]]):
    """Index of the nearest centre, as an expression over literals (k is a
    small parameter, so the centres travel with the plan)."""
    dists = F.array(*[F.pow(F.col("latitude") - F.lit(a), 2) + F.pow(F.col("longitude") - F.lit(b), 2)
                      for a, b in centres])
    return (F.array_position(dists, F.array_min(dists)) - 1).cast("int")


def kmeans_clusters(points: DataFrame, k: int = 20, seed: int = 7) -> DataFrame:
    """k-means on (latitude, longitude): Spark ML's k-means|| start and
    Lloyd iterations, then `settled_centres`. Returns zpid, cluster and
    centre."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    pts = points.select("zpid", "latitude", "longitude").cache()
    vec = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features").transform(pts)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0, initMode="k-means||").fit(vec)
    start = [tuple(float(x) for x in c) for c in model.clusterCenters()]
    centres = settled_centres(pts, start + start[:1] * (k - len(start)))
    assigned = pts.withColumn("cluster", _nearest(centres))
    lat, lon = (F.element_at(F.array(*[F.lit(c[i]) for c in centres]), F.col("cluster") + 1) for i in (0, 1))
    return assigned.select("zpid", "cluster", lat.alias("centre_lat"), lon.alias("centre_lon"))


def settled_centres(pts: DataFrame, centres: list[tuple[float, float]]) -> list[tuple[float, float]]:
    """Lloyd rounds from `centres` until no point of `pts` changes cluster, so
    every centre is the mean of its points. A centre without points moves to
    one of the points farthest from theirs, as long as any lies off its
    centre. Every round lowers the total squared distance, so the rounds end."""
    while True:
        assigned = pts.withColumn("cluster", _nearest(centres))
        means = assigned.groupBy("cluster").agg(F.avg("latitude").alias("a"), F.avg("longitude").alias("b"))
        found = {r["cluster"]: (r["a"], r["b"]) for r in means.collect()}
        moved = [found.get(i, c) for i, c in enumerate(centres)]
        empty = [i for i in range(len(centres)) if i not in found]
        if empty:
            own = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in moved])[F.col("cluster")]
            off = F.pow(F.col("latitude") - own["a"], 2) + F.pow(F.col("longitude") - own["b"], 2)
            far = (assigned.select("latitude", "longitude", off.alias("off")).where("off > 1e-18").distinct()
                   .orderBy(F.desc("off"), "latitude", "longitude").limit(len(empty)).collect())
            for i, r in zip(empty, far):
                moved[i] = (r["latitude"], r["longitude"])
            if far:
                centres = moved
                continue
        if assigned.where(_nearest(moved) != F.col("cluster")).isEmpty():
            return moved
        centres = moved


def geo_clusters(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """Twenty geographic clusters of listings (each listing at its newest
    position) by k-means on latitude and longitude."""
    src = tables.listing_source(spark, base)
    pts = latest_source_rows(src, ["latitude", "longitude"]).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return kmeans_clusters(pts, k)


PRICE_NUMERIC = ["living_area", "bedrooms", "bathrooms", "lot_area_value", "latitude", "longitude",
                 "days_on_zillow", "time_on_zillow", "video_count"]
PRICE_FLAGS = ["is_featured", "is_showcase_listing", "sub_type_is_new_home", "sub_type_is_open_house",
               "is_non_owner_occupied"]
PRICE_CATEGORIES = ["city", "home_type", "broker_name", "new_construction_type", "home_status"]


def price_examples(src: DataFrame) -> DataFrame:
    cols = ["price", *PRICE_NUMERIC, *PRICE_FLAGS, *PRICE_CATEGORIES]
    ex = latest_source_rows(src, cols).where((F.col("price") > 0) & F.col("living_area").isNotNull())
    return ex.withColumn("holdout", F.coalesce(F.col("zpid").try_cast("long") % 10 == 0, F.lit(False)))


def fit_price_model(train: DataFrame, seed: int = 11):
    """Gradient-boosted trees on the log ratio of the price to the area
    estimate (living area times the city's median price per square foot),
    with absolute loss: the trees learn the conditional median correction
    to the area estimate, which suits errors measured in percent.
    Each category stands for the mean label of its training listings, drawn
    towards the overall mean when they are few, so there may be any number
    of cities and brokers; unseen ones get the overall mean."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import SQLTransformer, StringIndexer, TargetEncoder, VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep", stringOrderType="alphabetAsc")
                for c in PRICE_CATEGORIES]
    feats = [*PRICE_NUMERIC, *[f"{c}_n" for c in PRICE_FLAGS], *[f"{c}_level" for c in PRICE_CATEGORIES]]
    means = TargetEncoder(inputCols=[f"{c}_ix" for c in PRICE_CATEGORIES], outputCols=[f"{c}_mean" for c in PRICE_CATEGORIES],
                          labelCol="label", targetType="continuous", smoothing=20.0, handleInvalid="keep")
    # A sum is a plain number to the trees; the encoder's own columns are still marked as categories.
    levels = SQLTransformer(statement="SELECT *, " + ", ".join(f"{c}_mean + 0 AS {c}_level" for c in PRICE_CATEGORIES) + " FROM __THIS__")
    assembler = VectorAssembler(inputCols=feats, outputCol="features", handleInvalid="keep")
    gbt = GBTRegressor(labelCol="label", featuresCol="features", lossType="absolute", maxIter=30, maxDepth=3,
                       stepSize=0.05, subsamplingRate=0.8, minInstancesPerNode=5, seed=seed)
    return Pipeline(stages=[*indexers, means, levels, assembler, gbt]).fit(_prepare(train))


def with_area_estimate(ex: DataFrame, train: DataFrame) -> DataFrame:
    """Add `area_estimate`: living area times the median price per square
    foot of training listings in the same city (all training listings when
    the city has none), times the home type's factor: the median, over
    training listings of that type in every city, of their price per square
    foot relative to their city's median. Medians come from mergeable
    quantile summaries (exact below a few thousand listings per group);
    they only feed the model, so a summary's bounded rank error is fine."""
    priced = train.where(F.col("living_area") > 0).withColumn("_ppsf", F.col("price") / F.col("living_area"))
    per_city = priced.groupBy("city").agg(F.percentile_approx("_ppsf", 0.5, 10_000).alias("_city_ppsf"))
    overall = priced.agg(F.percentile_approx("_ppsf", 0.5, 10_000).alias("_all_ppsf"))

    def attach(df):
        # `overall` is a single row; joining it on a constant attaches it to
        # every row.
        out = df.join(per_city, "city", "left").withColumn("_one", F.lit(1))
        out = out.join(overall.withColumn("_one", F.lit(1)), "_one").drop("_one")
        return out.withColumn("_ppsf_base", F.coalesce(F.col("_city_ppsf"), F.col("_all_ppsf")))

    rel = attach(priced).select("home_type", F.log(F.col("_ppsf") / F.col("_ppsf_base")).alias("_rel"))
    per_type = rel.groupBy("home_type").agg(F.percentile_approx("_rel", 0.5, 10_000).alias("_type_rel"))
    out = attach(ex).join(per_type, "home_type", "left")
    factor = F.exp(F.coalesce(F.col("_type_rel"), F.lit(0.0)))
    return out.withColumn("area_estimate", F.col("living_area") * F.col("_ppsf_base") * factor).drop(
        "_city_ppsf", "_all_ppsf", "_ppsf_base", "_type_rel")


def _prepare(df: DataFrame) -> DataFrame:
    """Label and numeric features; a missing value becomes -1, a value the
    trees can split off on its own."""
    ok = F.col("area_estimate") > 0
    out = df.withColumn("label", F.when(ok, F.log(F.col("price")) - F.log(F.col("area_estimate"))).otherwise(0.0))
    for c in PRICE_FLAGS:
        out = out.withColumn(f"{c}_n", F.coalesce(F.col(c).cast("double"), F.lit(-1.0)))
    for c in PRICE_NUMERIC:
        out = out.withColumn(c, F.coalesce(F.col(c).cast("double"), F.lit(-1.0)))
    return out


def predict_prices(examples: DataFrame) -> DataFrame:
    """zpid and predicted price of the held-out ones of `examples`, by a model
    trained on the others."""
    examples = examples.cache()
    model = fit_price_model(examples.where(~F.col("holdout") & (F.col("area_estimate") > 0)))
    predicted = model.transform(_prepare(examples.where("holdout")))
    return predicted.select("zpid", (F.col("area_estimate") * F.exp("prediction")).alias("predicted_price"))


def listing_price_model(spark: SparkSession, base: str) -> DataFrame:
    """Train on listings whose zpid does not end in 0 and predict the asking
    price of the held-out ones."""
    ex = price_examples(tables.listing_source(spark, base))
    return predict_prices(with_area_estimate(ex, ex.where(~F.col("holdout"))))
