"""Evaluate each model against a baseline on held-out rows and check for data leakage."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import lit

from ludomart import schemas
from ludomart.models import features, forecast, market, queries, recommend, texts
from ludomart.plans.tables import open_tables
from ludomart.session import materialize
from ludomart.silver.owners import clean_owner_estimates
from ludomart.silver.reviews import review_texts
from ludomart.sources.export import ExportReader
from tests.builders import DAY_2, NOON, make_df
from tests.compare import assert_rows_equal, fetch_sql_rows


def mean_absolute_log_error(pairs):
    return np.mean(
        [abs(np.log1p(predicted) - np.log1p(actual)) for predicted, actual in pairs]
    )


def test_sentiment_meets_min_auc_on_held_out_reviews(spark, sample_dir):
    predictions = queries.review_sentiment_model(spark, sample_dir).collect()
    expected_sql = "SELECT appid, review_id, review_id % 5 = 0, voted_up FROM result"
    assert_rows_equal(
        [row[:4] for row in predictions],
        fetch_sql_rows(sample_dir, "review_texts", expected_sql),
    )
    assert all(0 <= row.probability <= 1 for row in predictions)
    positive_scores, negative_scores = (
        np.array(
            [
                row.probability
                for row in predictions
                if row.held_out and row.voted_up is label
            ]
        )
        for label in (True, False)
    )
    area_under_curve = (
        np.sign(positive_scores[:, None] - negative_scores).mean() + 1
    ) / 2
    assert area_under_curve >= 0.8


def test_sentiment_ignores_case_and_held_out_labels(spark):
    def predict_probabilities(held_out_label):
        rows = [
            (1, "great fun", True),
            (2, "dull", False),
            (3, "GREAT Fun", None),
            (4, None, None),
        ]
        rows += [
            (5, "great", held_out_label),
            (6, "", None),
            (7, "the " * 50_000 + "dull", None),
        ]
        reviews_df = make_df(
            spark, "review_id bigint, review string, voted_up boolean", rows
        )
        predictions_df = texts.predict_review_sentiment(
            reviews_df.withColumn("appid", lit(1))
        )
        return dict(predictions_df.select("review_id", "probability").collect())

    probs = predict_probabilities(True)
    assert probs == predict_probabilities(False)
    assert probs[1] == probs[3] > probs[4] == probs[6] > probs[2] >= probs[7]


def test_term_frequencies_count_every_word_in_large_vocabulary(spark):
    num_words = 3 * features.NUM_HASH_FEATURES
    text_df = make_df(
        spark, "text string", [(" ".join(f"w{n}" for n in range(num_words)),)]
    )
    assert (
        features.with_term_frequencies(text_df, "text").first().features.values.sum()
        == num_words
    )


def test_suggested_genres_beat_most_frequent_baseline(spark, sample_dir):
    game_genres = {
        pair for pair in fetch_sql_rows(sample_dir, "game_genre") if pair[1] is not None
    }
    [(most_common, _)] = Counter(
        genre for appid, genre in game_genres if appid % 5
    ).most_common(1)
    suggestions = queries.suggest_genres(spark, sample_dir).collect()
    assert {row.appid for row in suggestions if row.has_genre} == {
        appid for appid, _ in game_genres
    }
    assert all(row.suggested_genre_id is not None for row in suggestions)
    test_rows = [row for row in suggestions if row.held_out and row.has_genre]
    hit_rate = np.mean(
        [(row.appid, row.suggested_genre_id) in game_genres for row in test_rows]
    )
    assert (
        hit_rate
        >= np.mean([(row.appid, most_common) in game_genres for row in test_rows]) + 0.1
    )


def test_genre_seen_only_in_held_out_games_is_never_suggested(spark):
    games_df = make_df(
        spark, "appid bigint, short_description string", [(1, None), (5, "cars")]
    )
    bridge_df = make_df(spark, schemas.GAME_GENRE, [(1, "puzzle"), (5, "racing")])
    assert_rows_equal(
        texts.suggest_genres(games_df, bridge_df).select("suggested_genre_id"),
        [("puzzle",)] * 2,
    )


def test_forecast_beats_mean_baseline(spark, sample_dir):
    mean_peak_sql = f"""SELECT appid, exp(avg(ln(1 + peak_players))) - 1 FROM result
        WHERE stat_date <= '{queries.BACKTEST_ORIGIN}' GROUP BY appid"""
    means = dict(fetch_sql_rows(sample_dir, "daily_peaks", mean_peak_sql))
    rows = queries.forecast_daily_players(spark, sample_dir).collect()
    assert Counter(row.appid for row in rows) == dict.fromkeys(means, 7)
    labeled_rows = [row for row in rows if row.actual_peak is not None]
    baseline = mean_absolute_log_error(
        (means[row.appid], row.actual_peak) for row in labeled_rows
    )
    assert (
        mean_absolute_log_error(
            (row.predicted_peak, row.actual_peak) for row in labeled_rows
        )
        <= 0.92 * baseline
    )


def test_forecast_does_not_leak_future_data(spark):
    rows = [(1, -20_000, 8), (1, 2, 2**62), (2, 2, 5)]
    fact_df = make_df(
        spark, schemas.PLAYER_COUNTS, [(a, NOON + timedelta(d), n) for a, d, n in rows]
    )
    result_df = forecast.forecast_daily_peaks(fact_df, DAY_2, days=2).drop(
        "forecast_date"
    )
    assert_rows_equal(result_df, [(1, 8.0, 2**62), (1, 8.0, None)])


def test_owner_estimates_beat_mean_baseline_without_label_leakage(spark, sample_dir):
    rows = queries.estimate_owners_model(spark, sample_dir).collect()
    assert all(0 <= row.predicted_owners < np.inf for row in rows)
    labeled_rows = [row for row in rows if row.owners_mid is not None]
    train_mean = np.expm1(
        np.mean([np.log1p(row.owners_mid) for row in labeled_rows if not row.held_out])
    )
    test_rows = [row for row in labeled_rows if row.held_out]
    baseline = mean_absolute_log_error(
        (train_mean, row.owners_mid) for row in test_rows
    )
    assert (
        mean_absolute_log_error(
            (row.predicted_owners, row.owners_mid) for row in test_rows
        )
        <= 0.7 * baseline
    )

    tables = open_tables(spark, sample_dir)
    estimates_df = clean_owner_estimates(
        ExportReader(spark, sample_dir).owners.latest()
    )
    input_dfs = [
        tables[name] for name in ("dim_game", "fact_player_count", "fact_reviews")
    ]
    predictions_df = market.estimate_owners(
        *input_dfs, estimates_df.where("appid % 5 != 0")
    )
    assert_rows_equal(
        predictions_df.drop("owners_mid"),
        [(*row[:2], row.predicted_owners) for row in rows],
    )


def within_cluster_sum_of_squares(points, labels):
    clusters = [points[labels == label] for label in set(labels)]
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def local_k_means(points, seed):
    centroids = np.random.default_rng(seed).choice(points, 6, replace=False)
    for _ in range(100):
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in set(labels)]
        )
    return labels


def test_segment_inertia_is_close_to_local_k_means(spark, sample_dir):
    rows = queries.segment_games(spark, sample_dir).collect()
    features_sql = """SELECT appid, ln(1 + mean_players), ln((1 + peak_players) / (1 + mean_players)),
        ln(1 + greatest(total_reviews, 0)) FROM result WHERE polls > 0"""
    assert_rows_equal(
        [row[:4] for row in rows],
        fetch_sql_rows(sample_dir, "fact_game_metrics", features_sql),
    )
    points = np.array([row[1:4] for row in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segments = np.array([row.segment for row in rows])
    best_inertia = min(
        within_cluster_sum_of_squares(points, local_k_means(points, seed))
        for seed in range(10)
    )
    assert set(segments) == set(range(6))
    assert within_cluster_sum_of_squares(points, segments) <= 1.3 * best_inertia


@pytest.mark.parametrize("counts", [[6], [6] * 9, [9, 1, 9, 4], [*range(7), 3]])
def test_games_with_identical_features_share_a_segment(spark, counts):
    games_df = spark.range(len(counts)).toDF("appid")
    fact_df = make_df(
        spark, schemas.PLAYER_COUNTS, [(app, NOON, n) for app, n in enumerate(counts)]
    )
    rows = market.segment_games(
        games_df, fact_df, make_df(spark, schemas.FACT_REVIEWS, [])
    ).collect()
    segments = [
        segment for _, segment in sorted({(row.audience, row.segment) for row in rows})
    ]
    assert len(rows) == len(counts) and len(segments) == len(set(counts))
    assert segments == sorted(segments) and segments[0] == 0


def test_recommendations_beat_popularity_baseline_on_held_out_likes(spark, sample_dir):
    games_df = open_tables(spark, sample_dir)["games"]
    reviews_df = review_texts(ExportReader(spark, sample_dir).reviews.read()).dropna(
        subset="author_id"
    )
    reviews_df = materialize(reviews_df.join(games_df, "appid", "left_semi"))
    seen = defaultdict(set)
    net_likes = Counter()
    held_out_likes = []
    for row in reviews_df.collect():
        if row.review_id % 5:
            seen[row.author_id].add(row.appid)
            net_likes[row.appid] += {True: 1, False: -1, None: 0}[row.voted_up]
        elif row.voted_up:
            held_out_likes.append((row.author_id, row.appid))

    recommendations = recommend.recommend_games(
        games_df, reviews_df.where("review_id % 5 != 0")
    ).collect()
    recommended_pairs = {(row.author_id, row.appid) for row in recommendations}
    assert Counter(author for author, _ in recommended_pairs) == dict.fromkeys(seen, 10)
    assert not any(appid in seen[author] for author, appid in recommended_pairs)

    popularity_ranking = sorted(net_likes, key=lambda appid: (-net_likes[appid], appid))
    baseline_pairs = {
        (a, app)
        for a in seen
        for app in [g for g in popularity_ranking if g not in seen[a]][:10]
    }
    assert len(recommended_pairs.intersection(held_out_likes)) > 1.5 * len(
        baseline_pairs.intersection(held_out_likes)
    )


def test_recommends_remaining_games_to_author_who_reviewed_almost_all(spark):
    genres = [("g", None)]
    games_df = make_df(
        spark, schemas.GAMES, [{"appid": n, "genres": genres} for n in range(1502)]
    )
    votes = [(1, n, True) for n in range(1500)] + [(2, 1500, True), (2, 1501, False)]
    rows = [
        {"author_id": author, "appid": app, "voted_up": up} for author, app, up in votes
    ]
    recommendations_df = recommend.recommend_games(
        games_df, make_df(spark, schemas.REVIEW_TEXTS, rows), count=2
    )
    # Author 2's votes on the genre cancel out, so the two authors share only the global cohort.
    assert_rows_equal(
        recommendations_df,
        [(1, 1, 1500, 1, None), (2, 1, 0, 1, None), (2, 2, 1, 1, None)],
    )
