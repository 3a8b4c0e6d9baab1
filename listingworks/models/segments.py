"""Cluster districts into market segments by price level and typical property size."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    lit,
    log,
    stddev_pop,
    struct,
)

from listingworks.functions.places import has_known_location
from listingworks.scratch import materialize_with_metric

FEATURE_COLUMNS = ("log_price", "log_surface")
# K-means can converge to a poor local optimum. Retry with the next seed while the unexplained variance ratio exceeds this.
ACCEPTABLE_SPREAD = 0.4
SEEDS = range(5)


def segment_districts(
    clean: DataFrame, num_segments: int = 5, min_listings: int = 5
) -> DataFrame:
    """Return each district's mean log price per square metre, mean log surface and k-means ``segment``.

    Both features are standardised and districts are weighted equally. Segments are numbered by ascending price.
    """
    districts, district_count = materialize_with_metric(
        _compute_district_features(clean, min_listings), count("*")
    )
    if district_count == 0:
        return districts.withColumn("segment", lit(0))

    moments = districts.agg(*map(_feature_stats, FEATURE_COLUMNS)).first()
    scaled = districts.withColumn(
        "features", array_to_vector(array(*map(_standardise, FEATURE_COLUMNS, moments)))
    )
    models = []
    for seed in SEEDS:
        models.append(KMeans(k=num_segments, seed=seed).fit(scaled))
        if models[-1].summary.trainingCost <= ACCEPTABLE_SPREAD * district_count * sum(
            m.varies for m in moments
        ):
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    centroids = best_model.clusterCenters()
    clusters_by_price = sorted(
        range(len(centroids)), key=lambda cluster: tuple(centroids[cluster])
    )
    segment = (array_position(lit(clusters_by_price), col("prediction")) - 1).cast(
        "int"
    )
    return best_model.transform(scaled).select(
        *districts.columns, segment.alias("segment")
    )


def _compute_district_features(clean: DataFrame, min_listings: int) -> DataFrame:
    return (
        clean.filter(
            has_known_location() & (col("price_per_m2") > 0) & (col("surface_m2") > 0)
        )
        .groupBy("city", "district")
        .agg(
            count("*").alias("listings"),
            avg(log("price_per_m2")).alias("log_price"),
            avg(log("surface_m2")).alias("log_surface"),
        )
        .filter(col("listings") >= min_listings)
    )


def _feature_stats(trait: str) -> Column:
    stddev = stddev_pop(trait)
    # Means of equal values can differ by floating-point error, which standardisation must not amplify.
    return struct(
        avg(trait).alias("mean"),
        stddev.alias("spread"),
        (stddev > 1e-12).alias("varies"),
    )


def _standardise(trait: str, moments: Row) -> Column:
    return (col(trait) - moments.mean) / moments.spread if moments.varies else lit(0.0)
