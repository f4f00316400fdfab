"""Test the models on held-out data and on small or degenerate inputs."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from stayledger.jobs.back_office import predictions
from tests.support import (
    index_by_id,
    to_money,
    day,
    sort_rows,
    stored,
    collect_sorted_tuples,
    write_extract,
)

CUTOFF = datetime(2019, 9, 1)
FIRST_NIGHT = date(2019, 12, 4)


@pytest.fixture
def large(data_dir):
    return data_dir / "sf0.1"


def test_cancellation_risk_meets_auc_and_calibration_thresholds(spark, large):
    scores_pdf = predictions.cancellation_risk(spark, large).toPandas()
    num_positives = scores_pdf.cancelled.sum()
    num_negatives = (~scores_pdf.cancelled).sum()
    rank_sum = scores_pdf.risk.rank()[scores_pdf.cancelled].sum()
    assert (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    ) >= 0.70
    assert abs(scores_pdf.risk.mean() - scores_pdf.cancelled.mean()) <= 0.04


def test_cancellation_risk_has_no_target_leakage_and_can_be_reloaded(
    spark, extract, tmp_path
):
    folios = stored(extract, "folios")
    holdout_folios = [
        f for f in folios if f["date_order"] >= CUTOFF and f["state"] is not None
    ]
    result_df = predictions.cancellation_risk(spark, extract, tmp_path / "model")
    risks = dict(collect_sorted_tuples(result_df, "folio_id", "risk"))
    assert set(risks) == set(index_by_id(holdout_folios))
    assert all(0 <= risk <= 1 for risk in risks.values())

    for folio in holdout_folios:
        folio.update(
            state="cancel", invoice_status="no", hotel_policy=None, amount_untaxed=None
        )
    retrained_df = predictions.cancellation_risk(
        spark, write_extract(tmp_path / "a", folios=folios)
    )
    assert dict(
        collect_sorted_tuples(retrained_df, "folio_id", "risk")
    ) == pytest.approx(risks)
    holdout_source = write_extract(tmp_path / "b", folios=holdout_folios)
    reloaded_df = predictions.cancellation_risk(
        spark, holdout_source, saved_model=tmp_path / "model"
    )
    assert dict(collect_sorted_tuples(reloaded_df, "folio_id", "risk")) == risks


def test_room_rate_model_beats_list_price_baseline(spark, large):
    products = index_by_id(stored(large, "products"))
    lines = index_by_id(stored(large, "folio_lines"))
    model_error = baseline_error = 0
    for line_id, price, predicted in collect_sorted_tuples(
        predictions.room_rate_model(spark, large)
    ):
        model_error += abs(predicted / float(price) - 1)
        baseline_error += abs(
            float(products[lines[line_id]["product_id"]]["list_price"] / price) - 1
        )
    assert model_error <= 0.6 * baseline_error


def test_room_rate_model_has_no_target_leakage_and_can_be_reloaded(
    spark, extract, tmp_path
):
    lines = stored(extract, "folio_lines")
    products = stored(extract, "products")
    priced_product_ids = {
        row["product_id"] for row in products if (row["list_price"] or 0) > 0
    }
    holdout_lines = [
        line
        for line in lines
        if line["kind"] == "room"
        and line["checkin_date"]
        and line["create_date"] >= CUTOFF
        if (line["price_unit"] or 0) > 0 and line["product_id"] in priced_product_ids
    ]
    result_df = predictions.room_rate_model(spark, extract, tmp_path / "model")
    rates = dict(collect_sorted_tuples(result_df, "line_id", "predicted_rate"))
    assert set(rates) == set(index_by_id(holdout_lines))
    assert all(0 < rate < math.inf for rate in rates.values())

    for line in holdout_lines:
        line["price_unit"] = to_money(1)
    repriced_source = write_extract(
        tmp_path / "a", folio_lines=lines, products=products
    )
    retrained_df = predictions.room_rate_model(spark, repriced_source)
    assert dict(
        collect_sorted_tuples(retrained_df, "line_id", "predicted_rate")
    ) == pytest.approx(rates)
    holdout_source = write_extract(
        tmp_path / "b", folio_lines=holdout_lines, products=products
    )
    reloaded_df = predictions.room_rate_model(
        spark, holdout_source, saved_model=tmp_path / "model"
    )
    assert (
        dict(collect_sorted_tuples(reloaded_df, "line_id", "predicted_rate")) == rates
    )


def count_rooms_per_night(source_dir) -> Counter:
    hotel_by_room = {
        row["product_id"]: row["warehouse_id"] for row in stored(source_dir, "products")
    }
    room_nights = {
        (row["room_id"], row["check_in"].date() + timedelta(days=offset))
        for row in stored(source_dir, "bookings")
        if row["status"] != "cancel" and row["check_in"] and row["check_out"]
        if hotel_by_room.get(row["room_id"]) is not None
        for offset in range((row["check_out"].date() - row["check_in"].date()).days)
    }
    return Counter((hotel_by_room[room], night) for room, night in room_nights)


def test_forecast_beats_seasonal_naive_baseline(spark, large):
    counts = count_rooms_per_night(large)
    model_error = baseline_error = 0
    for hotel, night, booked, forecast in collect_sorted_tuples(
        predictions.occupancy_forecast(spark, large)
    ):
        same_weekday = FIRST_NIGHT + timedelta(days=(night - FIRST_NIGHT).days % 7 - 7)
        model_error += (forecast - booked) ** 2
        baseline_error += (counts[hotel, same_weekday] - booked) ** 2
    assert math.sqrt(model_error) <= 0.95 * math.sqrt(baseline_error)


def test_forecast_covers_full_horizon_without_lookahead(spark, extract, tmp_path):
    counts = count_rooms_per_night(extract)
    rows = collect_sorted_tuples(predictions.occupancy_forecast(spark, extract))
    assert [row[:3] for row in rows] == sort_rows(
        (hotel, night, counts[hotel, night])
        for hotel in {hotel for hotel, night in counts if night < FIRST_NIGHT}
        for night in (FIRST_NIGHT + timedelta(days=offset) for offset in range(28))
    )
    assert all(0 <= row[3] < math.inf for row in rows)

    truncated_bookings = [
        row
        | {
            "check_out": row["check_out"]
            and min(row["check_out"], datetime(2019, 12, 4))
        }
        for row in stored(extract, "bookings")
    ]
    history_source = write_extract(
        tmp_path, bookings=truncated_bookings, products=stored(extract, "products")
    )
    history_only_rows = collect_sorted_tuples(
        predictions.occupancy_forecast(spark, history_source)
    )
    assert [row[3] for row in history_only_rows] == pytest.approx(
        [row[3] for row in rows]
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_have_low_within_cluster_variance(spark, data_dir, scale):
    guests_pdf = predictions.guest_segments(spark, data_dir / scale).toPandas()
    features = np.log1p(guests_pdf[["stays", "mean_days", "mean_lead"]].to_numpy())
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = guests_pdf.segment.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert distances[np.arange(len(labels)), labels].sum() <= 0.45 * (features**2).sum()
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95


def test_segment_features_match_guest_stay_history(spark, extract):
    stays_by_guest = defaultdict(list)
    for folio in stored(extract, "folios"):
        checkin = folio["checkin_date"]
        checkout = folio["checkout_date"]
        if folio["state"] != "cancel" and checkin and checkout and checkin < checkout:
            durations = (
                checkout - checkin,
                max(checkin - folio["date_order"], timedelta(0)),
            )
            stays_by_guest[folio["partner_id"]].append(
                [duration / timedelta(days=1) for duration in durations]
            )
    stays_by_guest.pop(None, None)
    rows = collect_sorted_tuples(predictions.guest_segments(spark, extract))
    assert [row[:2] for row in rows] == sorted(
        (partner_id, len(stays)) for partner_id, stays in stays_by_guest.items()
    )
    for partner_id, _, *means, segment in rows:
        assert means == pytest.approx(np.mean(stays_by_guest[partner_id], axis=0))
        assert segment in range(5)


def test_identical_guests_share_a_segment(spark, tmp_path):
    stay = {"date_order": day(0), "checkin_date": day(1), "checkout_date": day(2)}
    folios = [{"folio_id": n, "partner_id": n, **stay} for n in range(3)]
    segments_df = predictions.guest_segments(
        spark, write_extract(tmp_path, folios=folios)
    )
    assert collect_sorted_tuples(segments_df, "segment") == [(0,)] * 3


def split_dishes_by_cutoff(source_dir) -> tuple[dict, dict]:
    train_dishes = defaultdict(set)
    holdout_dishes = defaultdict(set)
    for order in stored(source_dir, "restaurant_orders"):
        for item in filter(None, order["order_list"] or []):
            dish = (item["name"] or "").strip(" ").lower()
            if dish and (item["item_qty"] or 0) > 0 and order["o_date"]:
                (train_dishes if order["o_date"] < CUTOFF else holdout_dishes)[
                    order["partner_id"]
                ].add(dish)
    train_dishes.pop(None, None)
    return train_dishes, holdout_dishes


def collect_recommendations(spark, source_dir) -> dict:
    recommendations = defaultdict(list)
    for partner_id, rank, dish in collect_sorted_tuples(
        predictions.menu_recommendations(spark, source_dir)
    ):
        recommendations[partner_id].append(dish)
        assert rank == len(recommendations[partner_id])
    return recommendations


def test_recommendations_beat_popularity_baseline(spark, large):
    train_dishes, holdout_dishes = split_dishes_by_cutoff(large)
    diner_counts = Counter(dish for dishes in train_dishes.values() for dish in dishes)
    popular_dishes = sorted(diner_counts, key=lambda dish: (-diner_counts[dish], dish))
    model_hits = baseline_hits = 0
    for partner_id, recommended in collect_recommendations(spark, large).items():
        model_hits += bool(holdout_dishes[partner_id] & set(recommended))
        unseen_dishes = [
            dish for dish in popular_dishes if dish not in train_dishes[partner_id]
        ]
        baseline_hits += bool(holdout_dishes[partner_id] & set(unseen_dishes[:3]))
    assert model_hits >= 1.3 * baseline_hits


def test_recommends_three_unseen_dishes_per_diner_when_available(spark, extract):
    train_dishes, _ = split_dishes_by_cutoff(extract)
    menu = set().union(*train_dishes.values())
    recommendations = collect_recommendations(spark, extract)
    assert set(recommendations) <= set(train_dishes)
    for partner_id, dishes in train_dishes.items():
        assert set(recommendations[partner_id]) <= menu - dishes
        assert (
            len(set(recommendations[partner_id]))
            == len(recommendations[partner_id])
            == min(3, len(menu - dishes))
        )


def test_decimal_point_errors_get_high_anomaly_scores(spark, data_dir, tmp_path):
    tables = {
        name: stored(data_dir / "sf0.01", name)
        for name in ("payments", "folios", "hotels")
    }
    # Inject synthetic decimal point errors.
    outliers = [payment for payment in tables["payments"] if payment["amount"] > 0][
        ::100
    ]
    for payment in outliers:
        payment["amount"] *= 100
    scores_df = predictions.payment_anomaly_scores(
        spark, write_extract(tmp_path, **tables)
    )
    sorted_scores = collect_sorted_tuples(scores_df, "score", "payment_id")
    top_ids = {
        payment_id for _, payment_id in sorted_scores[-len(sorted_scores) // 20 :]
    }
    assert sum(payment["payment_id"] in top_ids for payment in outliers) >= 0.8 * len(
        outliers
    )


def test_100x_outlier_ranks_first_in_small_groups(spark, tmp_path):
    payments = [
        {
            "payment_id": 100 * size + n,
            "warehouse_id": size,
            "create_uid": size,
            "currency": f"C{size}",
            "amount": to_money(100 + n if n < size - 1 else 10_000),
        }
        for size in (3, 7, 8)
        for n in range(size)
    ]
    new_hotel_payment = {
        "payment_id": 1,
        "warehouse_id": 1,
        "currency": "C8",
        "amount": to_money(10_000),
    }
    source = write_extract(tmp_path, payments=[*payments, new_hotel_payment])
    top_ranked_df = predictions.payment_anomaly_scores(spark, source).where(
        "rank_in_hotel = 1"
    )
    assert collect_sorted_tuples(top_ranked_df.where("score > 2.5"), "payment_id") == [
        (1,),
        (302,),
        (706,),
        (807,),
    ]


def test_every_payment_is_scored_and_ranked_within_its_hotel(spark, extract):
    scores_df = predictions.payment_anomaly_scores(spark, extract)
    assert set(index_by_id(scores_df)) == set(index_by_id(stored(extract, "payments")))
    scores_by_hotel = defaultdict(list)
    for hotel, rank, score in collect_sorted_tuples(
        scores_df, "warehouse_id", "rank_in_hotel", "score"
    ):
        scores_by_hotel[hotel].append(score)
        assert rank == len(scores_by_hotel[hotel])
        assert 0 <= score < math.inf
    assert all(
        scores == sorted(scores, reverse=True) for scores in scores_by_hotel.values()
    )
