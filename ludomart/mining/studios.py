"""Studio graph analysis: nodes are developers and publishers, and edges are shared game credits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    flatten,
    get,
    size,
    sort_array,
    when,
)

from ludomart.operators.dimensions import clean_names
from ludomart.operators.graph import (
    connected_components,
    count_teammates,
    compute_team_pagerank,
)
from ludomart.session import materialize, run_concurrently


def build_studio_teams(games: DataFrame) -> DataFrame:
    """Return each distinct set of `studios` credited together, with its number of `games`.

    A developer and a publisher with the same name are one studio. The `team` ID is the minimum
    appid of the team's games.
    """
    studio_names = flatten(array_compact(array("developers", "publishers")))
    return (
        games.groupBy(sort_array(clean_names(studio_names)).alias("studios"))
        .agg(F.min("appid").alias("team"), count("*").alias("games"))
        .where(size("studios") > 0)
    )


def find_studio_components(games: DataFrame) -> DataFrame:
    """Label each studio with its connected component in the graph of shared games.

    Team members are linked only to the team's first studio, which yields the same components as
    linking all pairs. The team's games are attributed to that studio, so each game is counted once.
    """
    teams = build_studio_teams(games).withColumn("a", get("studios", 0))
    edges = materialize(teams.select("a", explode("studios").alias("b"), "games"))
    game_counts = edges.groupBy(col("b").alias("node")).agg(
        F.sum(when(col("a") == col("b"), col("games"))).alias("games")
    )
    labeled_nodes = game_counts.join(
        connected_components(edges.where("a != b")), "node", "left"
    )
    studios = materialize(labeled_nodes.withColumn("label", coalesce("label", "node")))
    components = studios.groupBy("label").agg(
        F.min("node").alias("group_name"),
        count("*").alias("group_studios"),
        F.sum("games").alias("group_games"),
    )
    return studios.join(materialize(components), "label").select(
        col("node").alias("studio_name"), "group_name", "group_studios", "group_games"
    )


def compute_studio_pagerank(games: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each collaborating studio's partner count and PageRank, weighted by shared games."""
    teams = (
        build_studio_teams(games)
        .withColumn("size", size("studios"))
        .where(col("size") > 1)
    )
    memberships = materialize(
        teams.select(
            "team",
            "size",
            col("games").alias("weight"),
            explode("studios").alias("node"),
        )
    )
    partner_counts, scores = run_concurrently(
        games.sparkSession,
        [
            lambda: count_teammates(memberships),
            lambda: compute_team_pagerank(memberships, iterations),
        ],
    )
    return partner_counts.join(scores, "node").toDF(
        "studio_name", "partners", "influence"
    )
