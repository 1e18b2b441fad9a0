"""Models are accurate on held-out outcomes and do not leak future data."""

from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from keelson.functions.dates import before
from keelson.plans import models
from keelson.plans.models.segments import fill_empty_segments
from keelson.sources.inputs import read_table
from keelson.sources.schemas import EVENT_TABLES, PURCHASES, SESSIONS
from tests.support import parse_utc, make_df, query_duckdb, collect_sorted, write_source

pytestmark = pytest.mark.concurrent

RECENT_USERS_SQL = """
    WITH spending AS (
        SELECT DISTINCT event_id, user_id, usd_cost FROM in_app_purchase
        WHERE event_timestamp::DATE BETWEEN '2024-01-17' AND '2024-01-30'
    )
    SELECT user_id,
           NOT bool_or(event_timestamp::DATE BETWEEN '2024-01-17' AND '2024-01-30') AS churned,
           (SELECT coalesce(sum(usd_cost), 0) FROM spending WHERE user_id = s.user_id) AS revenue
    FROM session_started s WHERE user_id IS NOT NULL GROUP BY user_id
    HAVING bool_or(event_timestamp::DATE BETWEEN '2024-01-03' AND '2024-01-16')
"""
NEW_USERS_SQL = """
    SELECT user_id, day, EXISTS (
        FROM in_app_purchase
        WHERE user_id = r.user_id AND event_timestamp::DATE - day BETWEEN 1 AND 7
    )
    FROM (SELECT user_id, min(event_timestamp)::DATE AS day FROM new_user GROUP BY user_id) r
    WHERE user_id IS NOT NULL AND day BETWEEN '2024-01-10' AND '2024-01-23'
"""
SHIP_INTERACTIONS_SQL = """
    SELECT user_id, ship_id, event_timestamp::DATE, bought FROM (
        SELECT *, false AS bought FROM multiplayer_battle
        UNION ALL BY NAME SELECT *, true AS bought FROM ship_transaction WHERE sc_amount < 0
    ) WHERE user_id || ship_id IS NOT NULL AND event_timestamp < '2024-01-31'
"""

# Maps each prediction job to its prediction column and the reference SQL for its other columns.
PREDICTIONS = {
    models.churn_prediction: (
        "churn_probability",
        f"SELECT #1, #2 FROM ({RECENT_USERS_SQL})",
    ),
    models.user_revenue_forecast: (
        "predicted_revenue",
        f"SELECT #1, #3 FROM ({RECENT_USERS_SQL})",
    ),
    models.new_user_conversion_prediction: ("conversion_probability", NEW_USERS_SQL),
}


def area_under_roc(scores, labels):
    score_diffs = np.subtract.outer(
        scores[labels].to_numpy(), scores[~labels].to_numpy()
    )
    return (np.sign(score_diffs).mean() + 1) / 2


def read_events_before(spark, source, cutoff_date):
    return {
        name: read_table(spark, source, name).where(before(cutoff_date))
        for name in EVENT_TABLES
    }


def get_known_and_future_ships(source):
    known_ships = defaultdict(set)
    future_purchases = defaultdict(set)
    for user, ship, day, is_purchase in query_duckdb(source, SHIP_INTERACTIONS_SQL):
        if day < date(2024, 1, 17):
            known_ships[user].add(ship)
        elif is_purchase:
            future_purchases[user].add(ship)
    return known_ships, future_purchases


def get_recommendations_by_user(spark, source):
    recommendations = defaultdict(list)
    for user, rank, ship in collect_sorted(models.ship_recommendations(spark, source)):
        recommendations[user].append(ship)
        assert rank == len(recommendations[user])
    return recommendations


@pytest.mark.parametrize("events", ["odd", "empty"])
@pytest.mark.parametrize("job", PREDICTIONS)
def test_every_user_has_prediction_and_correct_label(
    strained_spark, sources, job, events
):
    source = sources[events]
    prediction_column, labels_sql = PREDICTIONS[job]

    predictions_df = job(strained_spark, source)

    assert collect_sorted(predictions_df.drop(prediction_column)) == query_duckdb(
        source, labels_sql
    )
    upper_bound = 1 if prediction_column.endswith("probability") else 1e6
    assert all(
        0 <= prediction <= upper_bound
        for (prediction,) in predictions_df.select(prediction_column).collect()
    )


def test_churn_model_meets_auc_threshold_without_leakage(spark, large_source):
    predictions_df = models.churn_prediction(spark, large_source)
    point_in_time_df = models.churn_prediction(
        spark, read_events_before(spark, large_source, date(2024, 1, 17))
    )

    assert collect_sorted(predictions_df.drop("churned")) == collect_sorted(
        point_in_time_df.drop("churned")
    )
    predictions_df = predictions_df.toPandas()
    assert (
        area_under_roc(predictions_df.churn_probability, predictions_df.churned) >= 0.70
    )


def test_conversion_model_meets_auc_threshold_using_only_first_day_features(
    spark, large_source
):
    predictions_df = models.new_user_conversion_prediction(spark, large_source)
    point_in_time_df = models.new_user_conversion_prediction(
        spark, read_events_before(spark, large_source, date(2024, 1, 11))
    )

    first_cohort_df = predictions_df.where("registration_day = '2024-01-10'")
    assert (
        collect_sorted(first_cohort_df.drop("converted"))
        == collect_sorted(point_in_time_df.drop("converted"))
        != []
    )
    predictions_df = predictions_df.toPandas()
    assert (
        area_under_roc(predictions_df.conversion_probability, predictions_df.converted)
        >= 0.60
    )


def test_forecast_identifies_top_spenders_and_approximates_total_revenue(
    spark, large_source
):
    forecast_df = models.user_revenue_forecast(spark, large_source).toPandas()

    actual_revenue = forecast_df.sort_values(
        "predicted_revenue", ascending=False
    ).actual_revenue.astype(float)
    assert actual_revenue.head(len(forecast_df) // 10).sum() >= actual_revenue.sum() / 2
    assert 0.5 <= forecast_df.predicted_revenue.sum() / actual_revenue.sum() <= 2


def test_forecast_is_robust_to_outlier_spender(spark, tmp_path):
    days = [parse_utc("2023-12-25"), parse_utc("2024-01-08"), parse_utc("2024-01-22")]
    sessions = [
        {"user_id": str(user), "event_timestamp": day}
        for user in range(300)
        for day in days * (1 + user % 7)
    ]
    purchases = [
        {"user_id": str(user), "event_timestamp": day, "usd_cost": Decimal(cost)}
        for user, cost in enumerate([9000, 1, 2, 5, 1, 3])
        for day in days
    ]
    source = write_source(tmp_path, {SESSIONS: sessions, PURCHASES: purchases})

    forecast_df = (
        models.user_revenue_forecast(spark, source).toPandas().set_index("user_id")
    )

    assert forecast_df.predicted_revenue.idxmax() == "0"
    assert (
        0.5
        <= forecast_df.predicted_revenue.sum() / float(forecast_df.actual_revenue.sum())
        <= 2
    )


@pytest.mark.parametrize("job", PREDICTIONS)
def test_scoring_uses_saved_model_without_retraining(
    spark, sample_source, tmp_path, job
):
    with pytest.raises(FileNotFoundError, match="No model"):
        job(spark, sample_source, tmp_path, train=False)

    expected = collect_sorted(job(spark, sample_source, tmp_path))

    assert collect_sorted(job(spark, sample_source, tmp_path, train=False)) == expected


def test_segments_are_compact_and_assign_users_to_nearest_centroid(spark, large_source):
    segments_df = models.player_segments(spark, large_source).toPandas()

    log_features = np.log1p(segments_df.drop(columns=["user_id", "segment"]).to_numpy())
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(segments_df.segment) == set(range(5))
    centroids = np.array(
        [points[segments_df.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = squared_distances[
        np.arange(len(segments_df)), segments_df.segment
    ]
    assert (assigned_distances <= squared_distances.min(axis=1)).mean() >= 0.95
    assert assigned_distances.sum() <= 0.4 * (points**2).sum()


def test_segments_count_distinct_events_and_group_users_with_identical_features(
    strained_spark, odd_source
):
    tables = [
        "session_started",
        "multiplayer_battle",
        "in_app_purchase",
        "ship_transaction",
    ]
    count_subqueries = ", ".join(
        f"(SELECT count(DISTINCT event_id) FROM {table} WHERE user_id = s.user_id)"
        for table in tables
    )
    expected_sql = f"SELECT DISTINCT user_id, {count_subqueries} FROM session_started s WHERE user_id IS NOT NULL"

    segments_df = models.player_segments(strained_spark, odd_source)

    assert collect_sorted(segments_df.drop("segment")) == query_duckdb(
        odd_source, expected_sql
    )
    assignments = {row[1:] for row in collect_sorted(segments_df)}
    assert len(assignments) == len({row[1:] for row in assignments})
    assert {row[0] for row in assignments} == set(range(5))


@pytest.mark.parametrize(
    ("sessions", "expected"), [("", []), ("abbc", [("a", 0), ("b", 1), ("c", 0)])]
)
def test_one_segment_per_distinct_point_when_fewer_points_than_segments(
    spark, tmp_path, sessions, expected
):
    source = write_source(
        tmp_path, {SESSIONS: [{"user_id": user} for user in sessions]}
    )

    assert (
        collect_sorted(
            models.player_segments(spark, source).select("user_id", "segment")
        )
        == expected
    )


def test_empty_segments_are_reseeded_with_farthest_points(spark):
    points_df = make_df(
        spark, [[[value]] for value in (0.0, 1.0, 5.0, 9.0)], "point array<double>"
    )

    assert fill_empty_segments(points_df, [[0.0], [100.0]], 3) == [[0.0], [9.0], [5.0]]


@pytest.mark.parametrize("events", ["sample", "odd", "empty"])
def test_recommends_up_to_ten_unseen_ships_per_user(spark, sources, events):
    source = sources[events]
    known_ships, _ = get_known_and_future_ships(source)
    catalogue = set().union(*known_ships.values())

    recommendations = get_recommendations_by_user(spark, source)

    assert recommendations.keys() <= known_ships.keys()
    for user, ships in known_ships.items():
        assert set(recommendations[user]) <= catalogue - ships
        assert (
            len(set(recommendations[user]))
            == len(recommendations[user])
            == min(10, len(catalogue - ships))
        )


def test_recommendations_outperform_popularity_baseline(spark, large_source):
    known_ships, future_purchases = get_known_and_future_ships(large_source)
    owner_counts = Counter(ship for ships in known_ships.values() for ship in ships)
    popular_ships = sorted(owner_counts, key=lambda ship: (-owner_counts[ship], ship))
    baseline = {
        user: [ship for ship in popular_ships if ship not in known_ships[user]][:10]
        for user in known_ships
    }

    def count_hits(recommendations):
        return sum(
            1
            for user in known_ships
            if future_purchases[user].intersection(recommendations[user])
        )

    assert count_hits(
        get_recommendations_by_user(spark, large_source)
    ) >= 1.5 * count_hits(baseline)
