"""Playing style features, player similarity search and clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.defaults import MIN_MINUTES
from touchline.frames import named_exprs
from touchline.functions.numbers import per_90
from touchline.models.versions import get_latest_appearance_values
from touchline.operators.aggregates import sums_or_zero
from touchline.operators.neighbours import nearest_neighbours
from touchline.sources.raw import scan_source
from touchline.storage.scratch import materialize

STYLE_FEATURES = (
    "goals_per_90",
    "assists_per_90",
    "cards_per_90",
    "minutes_per_appearance",
)


def compute_style_features(
    appearances_df: DataFrame, min_minutes: int = MIN_MINUTES
) -> DataFrame:
    """Compute career `minutes` and `STYLE_FEATURES` for players with at least `min_minutes`."""
    sum_columns = {
        "minutes": "minutes_played",
        "goals": "goals",
        "assists": "assists",
        "cards": "yellow_cards",
    }
    career_totals_df = (
        get_latest_appearance_values(appearances_df, *sum_columns.values())
        .groupBy("player_id")
        .agg(*sums_or_zero(**sum_columns), *named_exprs(n="count(*)"))
    )
    return career_totals_df.where(f"minutes >= {max(min_minutes, 1)}").select(
        "player_id",
        "minutes",
        *[
            per_90(name).alias(f"{name}_per_90")
            for name in ("goals", "assists", "cards")
        ],
        *named_exprs(minutes_per_appearance="minutes / n"),
    )


def _standardised_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the style features as z-scores. Constant features are set to 0."""
    styles_df = materialize(
        compute_style_features(scan_source(spark, data_dir, "raw_appearances"))
    )
    feature_stats = styles_df.agg(
        *named_exprs(
            **{
                x: f"struct(avg({x}), stddev_pop({x}), min({x}) < max({x}))"
                for x in STYLE_FEATURES
            }
        )
    ).first()
    return styles_df.withColumns(
        {
            name: (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)
            for name, (mean, stddev, has_variance) in zip(STYLE_FEATURES, feature_stats)
        }
    )


def similar_players(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Find each player's nearest neighbours by playing style, as potential replacements.

    The search is approximate, but the returned distances are exact.
    """
    features_df = _standardised_styles(spark, data_dir).withColumnRenamed(
        "player_id", "id"
    )
    return nearest_neighbours(features_df, STYLE_FEATURES, limit).selectExpr(
        "id AS player_id", "place", "neighbour AS similar_player_id", "distance"
    )


def player_style_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 6
) -> DataFrame:
    """Cluster players by style with k-means and compute each player's distance to their centroid.

    The features are goals, assists and yellow cards per 90 minutes, and minutes per appearance,
    all standardised.
    """
    styles_df = _standardised_styles(spark, data_dir)
    if styles_df.isEmpty():
        return styles_df.selectExpr(
            "player_id", "minutes", "0L AS cluster_id", "0D AS distance"
        )
    features_df = VectorAssembler(
        inputCols=list(STYLE_FEATURES), outputCol="features"
    ).transform(styles_df)
    model = KMeans(
        k=clusters, predictionCol="cluster", maxIter=50, tol=0.01, seed=0
    ).fit(features_df)
    assignments_df = _fill_empty_clusters(model.transform(features_df), clusters)
    centroids_df = assignments_df.groupBy("cluster").agg(
        *named_exprs(**{f"mean_{x}": f"avg({x})" for x in STYLE_FEATURES})
    )
    squared_distance = " + ".join(
        f"pow({name} - mean_{name}, 2)" for name in STYLE_FEATURES
    )
    return assignments_df.join(F.broadcast(centroids_df), "cluster").selectExpr(
        "player_id",
        "minutes",
        "bigint(cluster) AS cluster_id",
        f"sqrt({squared_distance}) AS distance",
    )


def _fill_empty_clusters(assignments_df: DataFrame, clusters: int) -> DataFrame:
    """Reassign one player from the largest cluster to each empty cluster.

    K-means can leave clusters empty when many players have identical features.
    """
    cluster_sizes = dict(assignments_df.groupBy("cluster").count().collect())
    empty_ids = [
        cluster_id for cluster_id in range(clusters) if cluster_id not in cluster_sizes
    ]
    if not empty_ids:
        return assignments_df
    largest_id = max(cluster_sizes, key=cluster_sizes.get)
    candidates_df = (
        assignments_df.where(f"cluster = {largest_id}")
        .select("player_id")
        .orderBy("player_id")
    )
    cluster_expr = F.col("cluster")
    for cluster_id, row in zip(
        empty_ids,
        candidates_df.take(min(len(empty_ids), cluster_sizes[largest_id] - 1)),
    ):
        cluster_expr = F.when(
            F.col("player_id") == row.player_id, cluster_id
        ).otherwise(cluster_expr)
    return assignments_df.withColumn("cluster", cluster_expr)
