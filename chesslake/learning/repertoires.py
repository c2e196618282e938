"""Player clustering and opening recommendations based on repertoires as White."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chesslake.functions.names import ECO_VOLUMES, is_eco_code, is_known
from chesslake.scratch import materialize


def _select_white_openings(games: DataFrame) -> DataFrame:
    return games.filter(is_known("white") & is_eco_code()).select(
        F.col("white").alias("player"), "eco", F.substring("eco", 1, 1).alias("volume")
    )


def cluster_repertoires(
    games: DataFrame, num_clusters: int = 5, min_games: int = 10, seed: int = 10
) -> DataFrame:
    """Cluster players with at least ``min_games`` by k-means on their game share per ECO volume."""
    shares = {
        f"share_{volume.lower()}": F.count_if(F.col("volume") == volume) / F.count("*")
        for volume in ECO_VOLUMES
    }
    players = materialize(
        _select_white_openings(games)
        .groupBy("player")
        .agg(
            F.count("*").alias("games"),
            *(share.alias(name) for name, share in shares.items()),
        )
        .filter(F.col("games") >= min_games)
    )
    if players.isEmpty():
        return players.withColumn("cluster", F.lit(0))
    features_df = players.withColumn("features", array_to_vector(F.array(*shares)))
    # The default solver fails when there are fewer distinct points than clusters.
    model = KMeans(
        k=num_clusters, seed=seed, solver="row", predictionCol="cluster"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def recommend_openings(games: DataFrame, limit: int = 5) -> DataFrame:
    """Recommend ECO codes that a player has not played, ranked by popularity among their peers.

    Peers are players with the same most-played ECO volume. Overall popularity breaks ties and
    backfills the list. Every collected array is bounded by the 500 possible codes.
    """
    players = materialize(
        _select_white_openings(games)
        .groupBy("player", "volume", "eco")
        .count()
        .groupBy("player", "volume")
        .agg(F.sum("count").alias("games"), F.collect_list("eco").alias("codes"))
        .groupBy("player")
        .agg(
            F.expr("min_by(volume, struct(-games, volume)) AS favourite"),
            F.flatten(F.collect_list("codes")).alias("tried"),
        )
    )
    peer_count_aggs = [
        F.count_if(F.col("favourite") == volume).alias(volume) for volume in ECO_VOLUMES
    ]
    ranking_per_volume = (
        players.select("favourite", F.explode("tried").alias("eco"))
        .groupBy("eco")
        .agg(F.count("*").alias("everyone"), *peer_count_aggs)
        .unpivot(["eco", "everyone"], list(ECO_VOLUMES), "favourite", "peers")
        .groupBy("favourite")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(-peers, -everyone, eco))).eco AS ranking"
            )
        )
    )
    recommendations = F.slice(F.array_except("ranking", "tried"), 1, limit)
    return (
        players.join(F.broadcast(ranking_per_volume), "favourite")
        .select("player", F.posexplode(recommendations).alias("index", "eco"))
        .select("player", (F.col("index") + 1).alias("place"), "eco")
    )
