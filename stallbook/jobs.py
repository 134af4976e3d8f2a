"""Registry of all jobs, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from stallbook import streaming
from stallbook.plans import (
    analyst,
    audits,
    customers,
    delivery,
    estimates,
    geography,
    incremental,
    ingestion,
    layout,
    notifications,
    predictions,
    refresh,
    sales,
)

Job = Callable[..., DataFrame]

_ALL_JOBS: tuple[Job, ...] = (
    sales.purchase_ledger,
    sales.purchase_ledger_legacy_boundary,
    sales.seller_monthly_sales,
    sales.sales_publication_changes,
    sales.products_with_category,
    sales.state_monthly_sales,
    sales.sales_cube,
    sales.seller_month_to_date,
    sales.seller_daily_sales_trend,
    sales.seller_sales_growth,
    sales.seller_revenue_bridge,
    sales.top_sellers_by_category,
    sales.seller_product_abc,
    sales.seller_price_position,
    sales.products_bought_together,
    geography.canonical_geolocation,
    geography.canonical_geolocation_modal,
    geography.zip_centroids,
    geography.zip_city_conflicts,
    geography.zip_city_clusters,
    geography.zip_median_centres,
    geography.geolocation_outliers,
    geography.missing_zip_coordinates,
    geography.seller_standard_city,
    geography.city_name_matching,
    geography.nearest_category_seller,
    geography.seller_local_market_share,
    geography.demand_zones,
    geography.delivery_hub_placement,
    delivery.delivery_fact,
    delivery.delivery_distance_export,
    delivery.seller_monthly_delivery,
    delivery.delivery_by_distance_band,
    delivery.delivery_time_curve,
    delivery.regional_delivery_disruptions,
    delivery.shipping_lane_performance,
    delivery.slow_delivery_outliers,
    delivery.seller_on_time_scorecard,
    delivery.order_fulfilment_funnel,
    delivery.seller_daily_backlog,
    delivery.seller_late_streaks,
    delivery.seller_record_at_purchase,
    refresh.full_refresh,
    ingestion.load_source_folder,
    ingestion.infer_source_schemas,
    ingestion.source_column_profile,
    ingestion.source_quarantine,
    ingestion.load_orders_csv,
    ingestion.load_geolocation_csv,
    ingestion.csv_to_seller_sales,
    layout.bucket_sources,
    analyst.run_sql,
    analyst.open_period_daily_sales,
    audits.unmapped_codes,
    audits.join_row_count_audit,
    audits.broken_references,
    audits.order_timeline_violations,
    audits.repeated_item_rows,
    audits.month_close_restatement,
    audits.sales_delivery_reconciliation,
    audits.legacy_boundary_impact,
    audits.city_rule_impact,
    audits.export_feed_differences,
    incremental.orders_upsert,
    incremental.ledger_incremental_refresh,
    incremental.delivery_summary_upsert,
    incremental.order_status_history,
    customers.customer_rfm_scores,
    customers.customer_cohort_retention,
    customers.seller_new_and_returning_customers,
    customers.seller_lapsed_customers,
    customers.repurchase_after_late_delivery,
    notifications.delivery_issue_alerts,
    notifications.deadline_reminders,
    notifications.slow_transit_warnings,
    notifications.seller_alert_digest,
    notifications.seller_dashboard_feed,
    estimates.approx_seller_customers,
    estimates.approx_rolling_customers,
    estimates.approx_delivery_percentiles,
    estimates.approx_best_selling_products,
    predictions.late_delivery_risk,
    predictions.delivery_days_estimate,
    predictions.freight_estimate,
    predictions.seller_churn_risk,
    predictions.customer_value_forecast,
    predictions.seller_order_forecast,
    predictions.product_recommendations,
    predictions.seller_segments,
    streaming.stream_landing_files,
    streaming.stream_order_tracking,
    streaming.stream_hourly_status_counts,
    streaming.stream_seller_monthly_sales,
    streaming.stream_late_delivery_alerts,
    streaming.stream_late_handovers,
    streaming.stream_stalled_orders,
    streaming.stream_zip_centroids,
)

JOBS = {job.__name__: job for job in _ALL_JOBS}
