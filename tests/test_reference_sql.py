"""Every job with a fixed answer equals its reference SQL run in DuckDB,
on the sf0.01 tables and on the small tables with nulls, repeats and
repeated keys."""

from __future__ import annotations

import os

import pytest

from kcentric.plans import feeds, popularity, proximity, quality, streams
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = {
    "filter_purchases": (popularity.filter_purchases_job, popularity.FILTER_PURCHASES_SQL),
    "product_customer_pairs": (
        popularity.product_customer_pairs_job,
        popularity.PRODUCT_CUSTOMER_PAIRS_SQL,
    ),
    "product_popularity": (popularity.product_popularity_job, popularity.PRODUCT_POPULARITY_SQL),
    "purchase_summary": (popularity.purchase_summary_job, popularity.PURCHASE_SUMMARY_SQL),
    "rank_products": (popularity.rank_products_job, popularity.RANK_PRODUCTS_SQL),
    "top_products": (popularity.top_products_job, popularity.TOP_PRODUCTS_SQL),
    "popularity_by_country": (
        popularity.popularity_by_country_job,
        popularity.POPULARITY_BY_COUNTRY_SQL,
    ),
    "top_products_per_country": (
        popularity.top_products_per_country_job,
        popularity.TOP_PRODUCTS_PER_COUNTRY_SQL,
    ),
    "popularity_by_month": (popularity.popularity_by_month_job, popularity.POPULARITY_BY_MONTH_SQL),
    "country_purchase_summary": (
        popularity.country_purchase_summary_job,
        popularity.COUNTRY_PURCHASE_SUMMARY_SQL,
    ),
    "popularity_rank_change": (
        popularity.popularity_rank_change_job,
        popularity.POPULARITY_RANK_CHANGE_SQL,
    ),
    "merge_popularity_increment": (
        popularity.merge_popularity_increment_job,
        popularity.MERGE_POPULARITY_INCREMENT_SQL,
    ),
    "dedupe_invoice_lines": (quality.dedupe_invoice_lines_job, quality.DEDUPE_INVOICE_LINES_SQL),
    "invoice_line_duplicates": (
        quality.invoice_line_duplicates_job,
        quality.INVOICE_LINE_DUPLICATES_SQL,
    ),
    "late_invoice_lines": (quality.late_invoice_lines_job, quality.LATE_INVOICE_LINES_SQL),
    "country_name_variants": (quality.country_name_variants_job, quality.COUNTRY_NAME_VARIANTS_SQL),
    "product_description_variants": (
        quality.product_description_variants_job,
        quality.PRODUCT_DESCRIPTION_VARIANTS_SQL,
    ),
    "quarantine_invoice_feed": (feeds.quarantine_invoice_feed_job, feeds.QUARANTINE_INVOICE_FEED_SQL),
    "read_transactions": (feeds.read_transactions_job, feeds.READ_TRANSACTIONS_SQL),
    "ingest_invoice_feed": (feeds.ingest_invoice_feed_job, feeds.INGEST_INVOICE_FEED_SQL),
    "stream_daily_popularity": (streams.stream_daily_popularity_job, streams.STREAM_DAILY_POPULARITY_SQL),
    "stream_quarantine_feed": (streams.stream_quarantine_feed_job, streams.STREAM_QUARANTINE_FEED_SQL),
    "stream_nearest_center": (streams.stream_nearest_center_job, streams.STREAM_NEAREST_CENTER_SQL),
    "quarantine_point_feed": (feeds.quarantine_point_feed_job, feeds.QUARANTINE_POINT_FEED_SQL),
    "ingest_point_feed": (feeds.ingest_point_feed_job, feeds.INGEST_POINT_FEED_SQL),
    "read_points": (feeds.read_points_job, feeds.READ_POINTS_SQL),
    "product_popularity_report": (
        feeds.product_popularity_report_job,
        feeds.PRODUCT_POPULARITY_REPORT_SQL,
    ),
    "point_distances": (proximity.point_distances_job, proximity.POINT_DISTANCES_SQL),
    "nearest_center": (proximity.nearest_center_job, proximity.NEAREST_CENTER_SQL),
    "kcenter_assignments_for_centers": (
        proximity.kcenter_assignments_for_centers_job,
        proximity.KCENTER_ASSIGNMENTS_FOR_CENTERS_SQL,
    ),
    "center_weights": (proximity.center_weights_job, proximity.CENTER_WEIGHTS_SQL),
    "cluster_profile": (proximity.cluster_profile_job, proximity.CLUSTER_PROFILE_SQL),
    "farthest_points": (proximity.farthest_points_job, proximity.FARTHEST_POINTS_SQL),
    "kcenter_objective": (proximity.kcenter_objective_job, proximity.KCENTER_OBJECTIVE_SQL),
    "objective_by_outlier_budget": (
        proximity.objective_by_outlier_budget_job,
        proximity.OBJECTIVE_BY_OUTLIER_BUDGET_SQL,
    ),
    "weighted_kcenter_objective": (
        proximity.weighted_kcenter_objective_job,
        proximity.WEIGHTED_KCENTER_OBJECTIVE_SQL,
    ),
    "uncovered_points": (proximity.uncovered_points_job, proximity.UNCOVERED_POINTS_SQL),
    "uncovered_weight": (proximity.uncovered_weight_job, proximity.UNCOVERED_WEIGHT_SQL),
    "center_ball_weights": (proximity.center_ball_weights_job, proximity.CENTER_BALL_WEIGHTS_SQL),
    "initial_radius": (proximity.initial_radius_job, proximity.INITIAL_RADIUS_SQL),
    "ball_weights": (proximity.ball_weights_job, proximity.BALL_WEIGHTS_SQL),
    "densest_ball": (proximity.densest_ball_job, proximity.DENSEST_BALL_SQL),
    "coincident_points": (proximity.coincident_points_job, proximity.COINCIDENT_POINTS_SQL),
    "point_dimension_profile": (
        proximity.point_dimension_profile_job,
        proximity.POINT_DIMENSION_PROFILE_SQL,
    ),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, folder):
    tables_dir = os.path.join(data_root(), folder)
    job, sql = CASES[name]
    assert_same(job(spark, tables_dir), tables_dir, sql)
