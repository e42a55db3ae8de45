"""Graph analysis of club transfer and teammate networks."""

from pyspark.sql import DataFrame, SparkSession

from touchline.frames import named_exprs
from touchline.models.versions import get_latest_appearance_values
from touchline.operators.components import connected_components
from touchline.operators.joins import join_null_safe
from touchline.operators.overlap import find_frequent_pairs
from touchline.operators.pagerank import page_rank
from touchline.sources.raw import scan_source
from touchline.storage.scratch import materialize


def transfer_network_rank(
    spark: SparkSession, data_dir: str, damping: float = 0.85
) -> DataFrame:
    """Rank clubs by PageRank over the transfer graph.

    Edges run from the selling club to the buying club, weighted by the number of distinct
    transfers, so signings from highly ranked clubs contribute more.
    """
    edges = materialize(
        scan_source(spark, data_dir, "raw_transfers")
        .where("from_club_id != to_club_id")
        .selectExpr(
            "player_id",
            "transfer_date",
            "from_club_id AS source",
            "to_club_id AS target",
        )
        .distinct()
        .groupBy("source", "target")
        .agg(*named_exprs(weight="count(*)"))
    )
    transfer_counts = (
        edges.selectExpr(
            "stack(2, source, 0L, weight, target, weight, 0L) AS (node, buys, sales)"
        )
        .groupBy("node")
        .agg(*named_exprs(moves_in="sum(buys)", moves_out="sum(sales)"))
    )
    return transfer_counts.join(page_rank(edges, damping), "node").withColumnRenamed(
        "node", "club_id"
    )


def teammate_groups(
    spark: SparkSession, data_dir: str, min_games: int = 20
) -> DataFrame:
    """Group players into connected components of the teammate graph.

    An edge links two players with at least `min_games` games on the same side. Each group is
    identified by its lowest player ID.
    """
    appearances = scan_source(spark, data_dir, "raw_appearances")
    lineups = get_latest_appearance_values(
        appearances, "game_id", "player_club_id"
    ).selectExpr(
        "game_id AS occasion", "player_club_id AS group", "player_id AS member"
    )
    edges = materialize(find_frequent_pairs(lineups.dropna(), min_games))
    degrees = (
        edges.selectExpr("explode(array(a, b)) AS node")
        .groupBy("node")
        .agg(*named_exprs(partners="count(*)"))
    )
    components = connected_components(edges)
    groups = components.groupBy("component").agg(
        *named_exprs(group_id="min(node)", group_size="count(*)")
    )
    return join_null_safe(
        degrees.join(components, "node"), groups, "component"
    ).selectExpr("node AS player_id", "partners", "group_id", "group_size")
