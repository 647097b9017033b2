"""Tests that approximate queries meet their documented guarantees, using brute-force references."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_is_geometric_median,
    assert_same_rows,
    collect_rows,
    run_named_query,
)
from waybill.queries import profiles, reviews, sales, star_schema

CATEGORY = "product_category_name_english"


def test_distinct_buyers_are_within_tolerance_for_every_grouping_set(
    spark, exports_folder
):
    fact = run_named_query("fact_order_items", exports_folder)
    customers = run_named_query("dim_customers", exports_folder)
    joined = fact.dropna(subset="customer_unique_id").merge(
        customers, on="customer_unique_id"
    )
    groups: dict[tuple, list] = {}
    for row in joined[
        joined.purchase_date_key.between(20160101, 20181231)
    ].itertuples():
        month = row.order_purchase_timestamp.date().replace(day=1)
        state = row.customer_state
        group_keys = [
            ("month_state", month, state),
            ("month", month, None),
            ("state", None, state),
        ]
        for key in (*group_keys, ("all", None, None)):
            groups.setdefault(key, []).append(row)

    estimates = {
        row[:3]: row[3:]
        for row in collect_rows(sales.distinct_buyers(spark, exports_folder))
    }

    assert estimates.keys() == groups.keys()
    for key, (item_count, buyer_count, order_count) in estimates.items():
        assert item_count == len(groups[key])
        assert buyer_count == pytest.approx(
            len({r.customer_unique_id for r in groups[key]}), 0.05, 3
        )
        assert order_count == pytest.approx(
            len({r.order_id for r in groups[key]}), 0.05, 3
        )


def test_amount_outliers_use_iqr_fences_from_approximate_quartiles(
    spark, exports_folder
):
    items, payments = (
        run_named_query(n, exports_folder)
        for n in ("stage_order_items", "dim_payments")
    )
    result_df = profiles.amount_outliers(spark, exports_folder)

    assert dict(result_df.dtypes)["lower_fence"] == "decimal(13,3)"
    result_rows = result_df.collect()
    assert [row.column_name for row in result_rows] == [
        "price",
        "freight_value",
        "payment_value",
    ]
    for row in result_rows:
        values = (items if row.column_name in items else payments)[
            row.column_name
        ].dropna()
        assert row.value_count == len(values)
        if values.empty:
            assert row[2:] == (None, None, None, None, 0)
            continue
        for quantile, estimate in ((0.25, row.q1), (0.75, row.q3)):
            assert (values < estimate).mean() <= quantile + 0.005
            assert (values <= estimate).mean() >= quantile - 0.005
        fence_offset = Decimal("1.5") * (row.q3 - row.q1)
        assert (row.lower_fence, row.upper_fence) == (
            row.q1 - fence_offset,
            row.q3 + fence_offset,
        )
        assert row.outliers == (~values.between(row.lower_fence, row.upper_fence)).sum()


def _bootstrap_standard_error(scored: pd.DataFrame) -> float | None:
    totals = scored.pivot_table(
        "review_score", "order_id", "is_late", ["count", "sum"], fill_value=0
    )
    if totals.shape[1] < 4 or (totals["count"] > 0).sum().min() < 30:
        return None
    num_orders = len(totals)
    weights = np.random.default_rng(1).multinomial(
        num_orders, np.full(num_orders, 1 / num_orders), 4000
    )
    not_late_means, late_means = (
        (weights @ totals["sum"].to_numpy()) / (weights @ totals["count"].to_numpy())
    ).T
    return float(np.nanstd(late_means - not_late_means))


def test_late_penalty_interval_matches_order_level_bootstrap(spark, exports_folder):
    scored = run_named_query("customer_sentiment", exports_folder).dropna(
        subset="review_score"
    )
    result_rows = reviews.late_penalty_interval(spark, exports_folder).collect()

    penalties_df = reviews.late_star_penalty(spark, exports_folder)
    assert_same_rows(
        [(row.scope, row.category, row.star_penalty) for row in result_rows],
        penalties_df.select("scope", "category", "star_penalty"),
    )
    for row in result_rows:
        group = (
            scored if row.scope == "all" else scored[scored[CATEGORY] == row.category]
        )
        assert row.orders == group.order_id.nunique()
        if (expected_std_error := _bootstrap_standard_error(group)) is None:
            assert (row.std_error, row.ci_low, row.ci_high) == (None, None, None)
        else:
            assert row.std_error == pytest.approx(expected_std_error, rel=0.15)
            assert row.ci_low == pytest.approx(row.star_penalty - 1.96 * row.std_error)
            assert row.ci_high == pytest.approx(row.star_penalty + 1.96 * row.std_error)


def test_adjusted_scores_satisfy_ridge_normal_equations(spark, exports_folder):
    scored = run_named_query("customer_sentiment", exports_folder).dropna(
        subset="review_score"
    )
    levels = {
        "seller": scored.seller_id,
        "category": scored[CATEGORY],
        "late": scored.is_late.map(str),
    }
    result_df = reviews.seller_adjusted_scores(spark, exports_folder)
    rows_by_level = {row[:2]: row for row in result_df.collect()}

    assert rows_by_level.keys() == {
        (factor, level) for factor in levels for level in levels[factor]
    }
    effects = {
        f: np.array([rows_by_level[f, level].effect for level in levels[f]])
        for f in levels
    }
    residuals = scored.review_score - scored.review_score.mean() - sum(effects.values())
    for (factor, level), row in rows_by_level.items():
        partial_residuals = (residuals + effects[factor])[levels[factor] == level]
        assert row.scored_rows == len(partial_residuals)
        assert row.overall_mean == pytest.approx(scored.review_score.mean())
        assert row.effect == pytest.approx(
            partial_residuals.sum() / (len(partial_residuals) + 10), abs=1e-8
        )


def test_seller_segments_are_compact_clusters_ordered_by_score(spark, exports_folder):
    ranked_df = reviews.seller_risk_matrix(spark, exports_folder).where(
        "risk_rank IS NOT NULL"
    )
    result_df = reviews.seller_segments(spark, exports_folder)

    assert_same_rows(
        result_df.drop("segment"), ranked_df.drop("negative_review_rate", "risk_rank")
    )
    sellers = result_df.toPandas()
    if sellers.empty:
        return
    features = pd.concat(
        [sellers.late_rate, sellers.mean_score, np.log(sellers.orders)], axis=1
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(sellers.segment).mean()
    assert list(centroids.index) == [1, 2, 3, 4]
    assert centroids.mean_score.is_monotonic_increasing
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(sellers)), sellers.segment - 1]
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12).mean() >= 0.98
    assert assigned_sq_distances.sum() <= 0.6 * (features.to_numpy() ** 2).sum()


def test_score_regression_matches_numpy(spark, exports_folder):
    terms = ["seller_processing_days", "carrier_transit_days", "is_late"]
    orders = run_named_query("order_summary", exports_folder).dropna(
        subset=["mean_score", *terms]
    )
    coefficients, r_squared = [None] * 4, None
    if len(orders):
        design_matrix = np.column_stack([np.ones(len(orders)), orders[terms]])
        solution, (residual_sum_squares,), *_ = np.linalg.lstsq(
            design_matrix, orders.mean_score
        )
        coefficients = solution.tolist()
        r_squared = float(
            1 - residual_sum_squares / (orders.mean_score.var(ddof=0) * len(orders))
        )

    term_coefficients = zip(["intercept", *terms], coefficients, strict=True)
    assert_same_rows(
        reviews.review_score_drivers(spark, exports_folder),
        [(term, value, len(orders), r_squared) for term, value in term_coefficients],
    )


def test_robust_centres_approximate_geometric_median(spark, exports_folder):
    geolocation = run_named_query("stage_geolocation", exports_folder)
    coordinate_columns = ["geolocation_lat", "geolocation_lng"]
    groups = dict(
        list(
            geolocation.dropna(subset=coordinate_columns).groupby(
                "geolocation_zip_code_prefix"
            )
        )
    )
    centres = star_schema.zip_robust_centres(spark, exports_folder).collect()

    assert sorted(row.zip_code_prefix for row in centres) == sorted(groups)
    for prefix, *centre in centres:
        assert_is_geometric_median(
            groups[prefix][coordinate_columns].to_numpy(), *centre
        )
