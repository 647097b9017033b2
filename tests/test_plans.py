"""Test query plan scalability: column pruning, skew handling and no single-task bottlenecks."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_final_plan, collect_rows, settings
from waybill.model import exports
from waybill.model.views import CUSTOMER_SENTIMENT, EXECUTIVE_OVERVIEW
from waybill.operators.joins import skew_join
from waybill.plans.staging import stage_export
from waybill.plans.star import Star
from waybill.plans.views import with_review_stats
from waybill.queries import (
    checks,
    delivery,
    profiles,
    reviews,
    sales,
    staging,
    star_schema,
)
from waybill.queries.catalog import queries_of
from waybill.reports import sentiment
from waybill.sources.scratch import materialize

ROWS = 30_000
UNIQUE_KEY_EXPR = "md5(string(id))"
SKEWED_KEY_EXPR = "md5(string(if(id % 3 = 0, 0, id)))"

# Simulate large inputs: disable auto-broadcast and lower partition size thresholds to kilobytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 40,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
}

LAZY_QUERIES = [
    *(
        query
        for module in (staging, checks, delivery)
        for query in queries_of(module).values()
    ),
    *(
        query
        for name, query in queries_of(star_schema).items()
        if name != "zip_robust_centres"
    ),
    *(profiles.orders_preview, profiles.order_date_gaps, profiles.null_profile),
    *(sales.executive_kpis, sales.revenue_sparkline_points, sales.kpi_sparkline_paths),
    *(
        reviews.negative_review_rate,
        reviews.cross_view_filter,
        reviews.delivery_correlation,
    ),
    reviews.late_penalty_interval,
]


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=lambda query: query.__name__)
def test_no_forced_broadcast_cross_join_global_window_or_python_udf(spark, odd, query):
    with settings(spark, LARGE_SCALE_CONF):
        plan = query(spark, odd)._jdf.queryExecution().executedPlan().toString()

    assert not re.search("Broadcast|Cartesian|Python|InArrow|InPandas", plan)
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)


@pytest.mark.parametrize(
    "query",
    [staging.stage_products, sales.executive_kpis, reviews.cross_view_filter],
    ids=lambda query: query.__name__,
)
def test_codegen_methods_stay_below_jit_size_limit(spark, odd, query, capsys):
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        query(spark, odd).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)

    assert max(map(int, method_sizes)) < 8000


def test_report_prunes_unused_columns(spark, odd):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_final_plan(reviews.score_by_variance(spark, odd))
    read_schemas = " ".join(re.findall(r"ReadSchema: (.*)", plan))

    assert "review_score" in read_schemas
    assert not re.search(
        "review_comment|price|customer_city|product_weight|order_status", read_schemas
    )


def test_cross_view_reports_scan_order_items_once(spark, odd, monkeypatch):
    def count_item_scans(df) -> int:
        plan = df._jdf.queryExecution().executedPlan().toString()
        return plan.count("raw_order_items.parquet")

    materialized_dfs = []
    monkeypatch.setattr(
        "waybill.plans.star.materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    with settings(
        spark, LARGE_SCALE_CONF | {"spark.sql.maxMetadataStringLength": 1000}
    ):
        assert count_item_scans(reviews.delivery_correlation(spark, odd)) == 1
        assert (
            sum(
                map(
                    count_item_scans,
                    [reviews.cross_view_filter(spark, odd), *materialized_dfs],
                )
            )
            == 1
        )


def test_kpis_shuffle_each_join_side_by_order_id_once(spark, odd):
    with settings(spark, LARGE_SCALE_CONF):
        plan = (
            sales.executive_kpis(spark, odd)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    plan_above_join = plan.split("SortMergeJoin [order_id")[0]

    assert len(re.findall(r"hashpartitioning\(order_id#\d+, \d+\)", plan)) == 2
    assert "hashpartitioning(order_id" not in plan_above_join


def generate_star(spark, **skewed_columns: list[str]) -> Star:
    """Build a synthetic star schema with ``ROWS`` rows per source table.

    In each skewed column, a single hot key accounts for a third of the rows.
    """
    keys = ("order_id", "customer_id", "customer_unique_id", "product_id", "seller_id")
    default_exprs = {
        **dict.fromkeys((*keys, "product_category_name"), UNIQUE_KEY_EXPR),
        **dict.fromkeys(exports.MILESTONE_COLUMNS, "'2018-03-01'"),
        **{
            "order_item_id": "id",
            "price": "hash(id) % 9999999",
            "review_score": "1 + id % 2 * 4",
        },
    }

    def build_staged_df(export):
        exprs = default_exprs | dict.fromkeys(
            skewed_columns.get(export.name, []), SKEWED_KEY_EXPR
        )
        columns = (
            f"CAST({exprs.get(name, 1)} AS {data_type}) AS {name}"
            for name, data_type in export.columns.items()
        )
        return stage_export(
            export, spark.range(0, ROWS, numPartitions=8).selectExpr(*columns)
        )

    return Star(spark, build_staged_df)


def test_skew_join_splits_hot_key_when_plain_join_does_not(spark):
    df = spark.range(0, ROWS, numPartitions=8).selectExpr(
        f"{SKEWED_KEY_EXPR} AS k", f"{UNIQUE_KEY_EXPR} AS x"
    )
    counts_df = df.groupBy("k").agg(F.count("*").alias("n"))

    with settings(spark, LARGE_SCALE_CONF):
        assert "skew=true" not in get_final_plan(df.join(counts_df, "k"))
        assert "skew=true" in get_final_plan(skew_join(df, counts_df, "k"))
        assert "skew=true" in get_final_plan(
            skew_join(df, counts_df, "k").groupBy("k").agg(F.max("x"))
        )


def test_all_view_joins_split_hot_keys(spark):
    skewed_items_star = generate_star(
        spark, order_items=["order_id", "seller_id", "product_id"]
    )
    skewed_customer_star = generate_star(spark, orders=["customer_id"])

    def get_skew_join_keys(df) -> list[str]:
        return sorted(re.findall(r"skew=true\) \[\S+ (\w+)#", get_final_plan(df)))

    with settings(spark, LARGE_SCALE_CONF):
        assert get_skew_join_keys(skewed_items_star.rated_items()) == [
            "order_id",
            "product_id",
            "seller_id",
        ]
        overview_df = skewed_customer_star.view(EXECUTIVE_OVERVIEW)
        assert get_skew_join_keys(overview_df) == ["customer_id", "customer_unique_id"]


def test_measures_avoid_item_review_fan_out_for_skewed_order(spark):
    star = generate_star(spark, order_items=["order_id"], order_reviews=["order_id"])
    num_pairs = (ROWS // 3) ** 2 + ROWS * 2 // 3

    assert star.rated_items().count() == ROWS
    rate_df = sentiment.negative_review_rate(star.rated_items(), {"all": ()})
    assert collect_rows(rate_df) == [("all", num_pairs, num_pairs // 2, 0.5)]


def test_measures_match_between_view_and_preaggregated_items(spark, odd):
    star = Star.from_exports(spark, odd)
    assert_same_rows(
        sentiment.seller_ratings(with_review_stats(star.view(CUSTOMER_SENTIMENT))),
        sentiment.seller_ratings(star.rated_items()),
    )
