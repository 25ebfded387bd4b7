"""Test report edge cases and compare sketch estimates with exact results."""

from datetime import date, timedelta
from math import ceil, floor

from ludomart import schemas
from ludomart.gold.measures import aggregate_player_counts
from ludomart.reports import activity, audience, catalog, queries, ratings, sketches
from tests.builders import DAY_1, DAY_2, DAY_3, DAY_4, NOON, make_df, page
from tests.compare import assert_rows_equal, fetch_sql_rows


def polls(spark, *rows):
    """Build a player count fact DataFrame from (appid, days after NOON, count) tuples."""
    timestamped_rows = [
        (appid, NOON + timedelta(days=days), count) for appid, days, count in rows
    ]
    return make_df(spark, schemas.PLAYER_COUNTS, timestamped_rows)


def test_genres_with_equal_player_counts_share_rank(spark):
    genres = make_df(spark, schemas.DIM_GENRE, [(genre, None) for genre in "abcd"])
    bridge = make_df(
        spark, schemas.GAME_GENRE, [(1, "a"), (1, "b"), (1, None), (2, "c"), (3, "d")]
    )
    fact = polls(spark, (1, 1, 5), (1, 0, 99), (2, 0, 1), (9, 0, 1000))
    assert_rows_equal(
        audience.rank_genres_by_players(genres, bridge, fact).drop("genre_name"),
        [("a", 1, 5, 1), ("b", 1, 5, 1), ("c", 1, 1, 3)],
    )


def test_large_review_sample_outranks_small_perfect_sample(spark):
    games = make_df(
        spark, schemas.DIM_GAME, [(1, "few"), (2, "many"), (3, "inconsistent")]
    )
    bridge = make_df(spark, schemas.GAME_GENRE, [(appid, "a") for appid in (1, 2, 3)])
    totals = make_df(
        spark, schemas.REVIEWS, [(1, NOON, 3, 3), (2, NOON, 1000, 950), (3, NOON, 0, 9)]
    )
    ranked = ratings.rank_best_rated_by_genre(games, bridge, totals)
    assert_rows_equal(ranked.select("pos", "name"), [(1, "many"), (2, "few")])


def test_company_with_overflowing_review_total_ranks_first(spark):
    publishers = make_df(
        spark, schemas.DIM_PUBLISHER, [(1, "unrated"), (2, "small"), (3, "huge")]
    )
    bridge = make_df(spark, schemas.GAME_PUBLISHER, [(1, 1), (2, 2), (3, 3), (4, 3)])
    totals = [(2, NOON, 5, 1), (3, NOON, 2**63 - 1, 1), (4, NOON, 2**63 - 1, 1)]
    ranked = ratings.rank_top_companies(
        publishers, bridge, make_df(spark, schemas.REVIEWS, totals), "publisher_id"
    )
    assert_rows_equal(
        ranked.select("pos", "publisher_id", "total_reviews"),
        [(1, 3, None), (2, 2, 5), (3, 1, 0)],
    )


def test_peak_at_is_earliest_peak_poll_for_max_long_counts(spark):
    fact = polls(spark, (1, -9000, 2**63 - 2), (1, 1, 2**63 - 1), (1, 0, 2**63 - 1))
    assert_rows_equal(
        aggregate_player_counts(fact, "appid").select("peak_at"), [(NOON,)]
    )


def test_catalog_cube_counts_each_game_once_across_genres(spark):
    games = make_df(spark, schemas.DIM_GAME, [(1,), (2,)])
    bridge = make_df(spark, schemas.GAME_GENRE, [(1, "a"), (1, "b"), (1, None)])
    cube = catalog.build_catalog_cube(
        games, bridge, make_df(spark, schemas.REVIEWS, [(1, NOON, 10)])
    )
    assert_rows_equal(
        cube.where("rollup_level IN (3, 7)").drop("release_year", "is_free"),
        [(3, "a", 1, 10), (3, "b", 1, 10), (3, None, 1, 0), (7, None, 2, 10)],
    )


def test_null_discount_ends_previous_discount_period(spark):
    discounts = {DAY_2: 0, DAY_3: 50, DAY_4: None}
    pages = [
        page(1, day, price_overview={"discount_percent": d})
        for day, d in discounts.items()
    ]
    fact = polls(spark, (1, 0, 999), (1, 1, 10), (1, 1.25, 20), (1, 2, 45), (1, 3, 999))
    lift = audience.compute_discount_lift(make_df(spark, schemas.DETAILS, pages), fact)
    assert_rows_equal(lift, [(1, 1, 2, 45.0, 15.0, 3.0)])


def test_missing_days_are_forward_filled_only(spark):
    games = make_df(spark, schemas.DIM_GAME, [(1,), (2,)])
    filled = activity.forward_fill_daily_players(
        games, polls(spark, (9, 0, 1), (1, 1, 4), (9, 2, 1))
    )
    never_polled = [(2, day, None, None, None) for day in (DAY_1, DAY_2, DAY_3)]
    polled = [
        (1, DAY_1, None, None, None),
        (1, DAY_2, 4, 0, 4.0),
        (1, DAY_3, 4, 1, 4.0),
    ]
    assert_rows_equal(filled, polled + never_polled)


def test_spike_requires_four_baseline_days_in_previous_week(spark):
    days_by_app = {1: (0, 1, 2, 3), 2: (-1, 1, 2, 3)}
    rows = [
        (app, day, n)
        for app, days in days_by_app.items()
        for day, n in zip(days, (1, 9, 11, 15))
    ]
    spikes = activity.detect_player_spikes(polls(spark, *rows, (1, 7, 30), (2, 7, 500)))
    assert_rows_equal(spikes, [(1, date(2026, 1, 8), 30, 10.0, 4)])


def test_collection_gap_must_exceed_36_hours(spark):
    gaps = activity.find_collection_gaps(
        polls(spark, *((1, day, 0) for day in (0, 1.5, 1.75, 3.375)))
    )
    assert_rows_equal(
        gaps, [(1, NOON + timedelta(days=1.75), NOON + timedelta(days=3.375), 39.0)]
    )


def is_near(estimate, exact, scale):
    return abs(estimate - exact) <= max(2, 0.05 * scale)


def test_approx_log_cardinality_is_within_tolerance(spark, sample_dir):
    exact = fetch_sql_rows(
        sample_dir,
        "typed_polls",
        """SELECT coalesce(week, 'all'), count(*), count(DISTINCT appid),
            count(DISTINCT fetched_at), count(DISTINCT (appid, fetched_at))
        FROM (SELECT *, date_trunc('week', fetched_at)::DATE::VARCHAR AS week FROM result)
        WHERE fault IS NULL GROUP BY ROLLUP (week)""",
    )
    estimated = queries.approx_log_cardinality(spark, sample_dir).collect()
    for actual, expected in zip(sorted(estimated), sorted(exact), strict=True):
        assert actual[:2] == expected[:2]
        assert all(map(is_near, actual[2:], expected[2:], expected[2:]))


def test_cardinality_estimate_is_unaffected_by_duplicates_and_partitioning(spark):
    log = spark.range(0, 100_000, 1, 1).selectExpr(
        "id AS ingest_seq",
        "id AS appid",
        "'1' AS player_count",
        "'2026-01-01T00:00:00' fetched_at",
    )
    baseline = max(sketches.estimate_log_cardinality(log).collect())
    duplicated = max(
        sketches.estimate_log_cardinality(log.union(log).repartition(7)).collect()
    )
    assert (
        duplicated.valid_rows == 2 * baseline.valid_rows
        and duplicated[2:] == baseline[2:]
    )
    assert is_near(baseline.apps, 100_000, 100_000) and is_near(
        baseline.grains, 100_000, 100_000
    )


def group_by_genre(sample_dir, statement, column):
    query = f"SELECT appid, list({column}) FROM result WHERE {column} IS NOT NULL GROUP BY appid"
    values_by_app = dict(fetch_sql_rows(sample_dir, statement, query))
    values_by_genre = {}
    for appid, genre in fetch_sql_rows(sample_dir, "game_genre"):
        if genre is not None and appid in values_by_app:
            values_by_genre.setdefault(genre, []).extend(values_by_app[appid])
    return values_by_genre


def test_approx_player_quantiles_are_within_tolerance(spark, sample_dir):
    counts = group_by_genre(sample_dir, "fact_player_count", "player_count")
    estimated = queries.approx_player_quantiles(spark, sample_dir).collect()
    assert_rows_equal(
        [row[:2] for row in estimated],
        [(genre, len(values)) for genre, values in counts.items()],
    )
    for genre, size, *quantiles in estimated:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(1, floor((probability - 0.005) * size))
            max_rank = ceil((probability + 0.005) * size)
            assert value in sorted(counts[genre])[min_rank - 1 : max_rank]


def test_approx_audience_overlap_is_within_tolerance(spark, sample_dir):
    authors = group_by_genre(sample_dir, "review_texts", "author_id")
    estimated = queries.approx_audience_overlap(spark, sample_dir).collect()
    assert_rows_equal(
        [row[:2] for row in estimated],
        [(a, b) for a in authors for b in authors if a < b],
    )
    for genre_a, genre_b, size_a, size_b, overlap in estimated:
        a, b = set(authors[genre_a]), set(authors[genre_b])
        assert is_near(size_a, len(a), len(a)) and is_near(size_b, len(b), len(b))
        assert overlap >= 0 and is_near(overlap, len(a & b), len(a | b))
