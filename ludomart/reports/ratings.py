"""Review volume and positive ratio reports by genre, company and review score."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, when

from ludomart.functions.numbers import (
    safe_ratio,
    total,
    widen_to_decimal,
    wilson_lower_bound,
)
from ludomart.gold.measures import get_latest_reviews
from ludomart.operators.ranking import top_n, top_n_per_group


def _is_rated() -> Column:
    return (col("total_reviews") > 0) & col("total_positive").isNotNull()


def _value_if_rated(col_name: str) -> Column:
    return when(_is_rated(), col(col_name))


def _build_pooled_aggregates(*sum_cols: str) -> list[Column]:
    """Build sums over rated games and `positive_ratio`, a ratio of sums, not a mean of ratios."""
    positive_sum, review_sum = (
        F.sum(widen_to_decimal(_value_if_rated(c)))
        for c in ("total_positive", "total_reviews")
    )
    sum_aggs = [
        total(_value_if_rated(col_name)).alias(col_name) for col_name in sum_cols
    ]
    return [*sum_aggs, safe_ratio(positive_sum, review_sum).alias("positive_ratio")]


def compute_review_performance(
    dimension: DataFrame,
    bridge: DataFrame,
    fact_reviews: DataFrame,
    key: str,
    *extra_aggs: Column
) -> DataFrame:
    """Compute the game count, rated game count and pooled review metrics per dimension row.

    `key` is the join key between the dimension and its bridge table. `extra_aggs` are additional
    aggregate expressions.
    """
    game_reviews = bridge.join(get_latest_reviews(fact_reviews), "appid", "left")
    review_stats = game_reviews.groupBy(key).agg(
        count("*").alias("games"),
        count_if(_is_rated()).alias("rated_games"),
        *_build_pooled_aggregates("total_reviews", "total_positive"),
        *extra_aggs,
    )
    return dimension.join(review_stats, key)


def rank_top_companies(
    dimension: DataFrame,
    bridge: DataFrame,
    fact_reviews: DataFrame,
    key: str,
    limit: int = 25,
) -> DataFrame:
    """Return the top developers or publishers by total review count.

    Ranking uses the exact decimal sum. The reported total is null if it overflows a bigint.
    """
    exact_reviews = F.sum(widen_to_decimal(_value_if_rated("total_reviews"))).alias(
        "exact_reviews"
    )
    companies = compute_review_performance(
        dimension, bridge, fact_reviews, key, exact_reviews
    )
    ranked = top_n(companies, [desc("exact_reviews"), key], limit)
    return ranked.drop("rated_games", "total_positive", "exact_reviews")


def summarize_reviews(fact_reviews: DataFrame) -> DataFrame:
    """Aggregate app counts and review totals per review score, using each app's latest fetch."""
    return (
        get_latest_reviews(fact_reviews)
        .groupBy("review_score")
        .agg(
            count("*").alias("apps"),
            count_if(_is_rated()).alias("rated_apps"),
            *_build_pooled_aggregates(
                "total_reviews", "total_positive", "total_negative"
            ),
        )
    )


def rank_best_rated_by_genre(
    dim_game: DataFrame, game_genre: DataFrame, fact_reviews: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each genre's top games by Wilson lower bound, which ranks 950/1,000 above 3/3."""
    positive_count = col("total_positive")
    review_count = col("total_reviews")
    scored_games = (
        get_latest_reviews(fact_reviews)
        .where(positive_count.between(1, review_count))
        .select(
            "appid",
            review_count,
            wilson_lower_bound(positive_count, review_count).alias("score"),
        )
    )
    candidates = scored_games.join(game_genre.dropna(subset="genre_id"), "appid")
    top_games = top_n_per_group(
        candidates, ["genre_id"], [desc("score"), "appid"], limit
    )
    return top_games.join(dim_game, "appid").select(
        "genre_id", "pos", "appid", "name", "total_reviews", "score"
    )
