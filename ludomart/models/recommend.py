"""Recommend games based on the ratings of authors with similar preferences.

Most authors have reviewed only two or three games, too few to find others who reviewed the same
ones. They do tend to stick to a genre, though, so authors are grouped into cohorts by favourite
genre and recommended their cohort's top-rated games. There are no author-author or game-game
comparisons, so the cost is linear in the number of reviews.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    struct,
)

from ludomart.operators.dedupe import keep_first, keep_last
from ludomart.operators.numbering import number_rows
from ludomart.operators.ranking import top_n_per_group
from ludomart.session import materialize

# Long rank ranges are exploded in chunks of this size.
_RANKS_PER_CHUNK = 1_000


def _get_latest_ratings(games: DataFrame, review_texts: DataFrame) -> DataFrame:
    """Return each author's latest `verdict` per game: 1 positive, -1 negative, 0 unknown."""
    authored_reviews = review_texts.dropna(subset="author_id")
    latest_reviews = keep_last(
        authored_reviews, ["author_id", "appid"], ["created_at", "review_id"]
    )
    rating = coalesce(col("voted_up").cast("int") * 2 - 1, lit(0))
    genres = games.select(
        "appid", array_distinct(array_compact("genres.id")).alias("genres")
    )
    return latest_reviews.join(materialize(genres), "appid").select(
        "author_id", "appid", "genres", rating.alias("verdict")
    )


def _assign_cohorts(ratings: DataFrame) -> DataFrame:
    """Assign each author to the global cohort and to their favourite genre's cohort, if any.

    Stores list a game's main genre first, so each genre gets half the weight of the previous one.
    """
    genre_affinities = (
        ratings.select(
            "author_id", "verdict", posexplode("genres").alias("place", "genre_id")
        )
        .groupBy("author_id", "genre_id")
        .agg(F.sum(col("verdict") * F.pow(0.5, "place")).alias("liking"))
        .where(col("liking") > 0)
    )
    top_genres = keep_last(genre_affinities, ["author_id"], ["liking", "genre_id"])
    review_counts = ratings.groupBy("author_id").agg(F.count("*").alias("reviewed"))
    cohort_ids = array_distinct(array("genre_id", lit(None)))
    return (
        review_counts.join(top_genres, "author_id", "left")
        .withColumn("genre_id", explode(cohort_ids))
        .select("author_id", "reviewed", struct("genre_id").alias("circle"))
    )


def recommend_games(
    games: DataFrame, review_texts: DataFrame, count: int = 10
) -> DataFrame:
    """Recommend up to `count` games per author, best first, excluding games they have reviewed.

    `score` is a game's positive minus negative ratings within the cohort `taste_genre_id`. If that
    cohort has too few candidates, the list falls back to the global ranking, with a null
    `taste_genre_id`. For an author with n reviews, the top n + `count` ranks contain `count`
    unreviewed games, so lower ranks can safely be skipped.
    """
    ratings = materialize(_get_latest_ratings(games, review_texts))
    cohorts = materialize(_assign_cohorts(ratings))
    game_scores = (
        ratings.join(cohorts, "author_id")
        .groupBy("circle", "appid")
        .agg(F.sum("verdict").alias("score"))
        .where(col("score") > 0)
    )
    rankings = number_rows(game_scores, ["circle", desc("score"), "appid"], "place")
    rank_bounds = rankings.groupBy("circle").agg(
        F.min("place").alias("head"), F.max("place").alias("tail")
    )
    max_rank = least(col("head") + col("reviewed") + count - 1, "tail")
    chunk_end = least(col("piece") + _RANKS_PER_CHUNK - 1, max_rank)
    candidates = (
        cohorts.join(materialize(rank_bounds), "circle")
        .withColumn("piece", explode(sequence("head", max_rank, lit(_RANKS_PER_CHUNK))))
        .select("author_id", explode(sequence("piece", chunk_end)).alias("place"))
        .join(rankings, "place")
        .join(ratings, ["author_id", "appid"], "left_anti")
        .withColumn("taste_genre_id", col("circle.genre_id"))
    )
    priority_order = [col("taste_genre_id").isNull(), "place"]
    distinct_candidates = keep_first(candidates, ["author_id", "appid"], priority_order)
    return top_n_per_group(
        distinct_candidates, ["author_id"], priority_order, count
    ).select("author_id", "pos", "appid", "score", "taste_genre_id")
