"""Registry of batch jobs by name, used by the CLI."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from anaquel.learning import jobs as learning
from anaquel.plans.audits import jobs as audits
from anaquel.plans.baskets import jobs as baskets
from anaquel.plans.customers import jobs as customers
from anaquel.plans.dimensions import jobs as dimensions
from anaquel.plans.exchange import deliveries
from anaquel.plans.inventory import jobs as inventory
from anaquel.plans.marketing import jobs as marketing
from anaquel.plans.medallion import (
    bronze,
    daily_run,
    erasure,
    gold,
    quality,
    restatement,
    silver,
)
from anaquel.plans.returns import jobs as returns
from anaquel.plans.sales import jobs as sales
from anaquel.plans.updates import jobs as updates

_ALL_JOBS = (
    daily_run.medallion_daily_run,
    daily_run.medallion_daily_run_at_year_close,
    daily_run.medallion_curated_run,
    erasure.member_erasure,
    restatement.gold_restatement_report,
    bronze.bronze_ingest,
    silver.silver_build,
    silver.silver_members,
    silver.channel_label_standardisation,
    gold.gold_build,
    gold.gold_build_at_year_close,
    quality.quality_report,
    dimensions.product_dimension,
    dimensions.store_dimension,
    dimensions.customer_dimension,
    dimensions.customer_dimension_at_year_close,
    sales.sales_fact,
    sales.daily_sales,
    sales.executive_dashboard,
    sales.sales_cube,
    sales.top_products,
    sales.store_sales_trend,
    sales.store_productivity,
    sales.product_abc_classes,
    sales.hourly_sales_profile,
    sales.approx_ticket_quantiles,
    sales.discount_and_margin,
    sales.sale_price_outliers,
    sales.price_elasticity,
    inventory.inventory_fact,
    inventory.stockout_risk,
    inventory.inventory_cover_history,
    inventory.stockout_alert_backtest,
    inventory.stockout_episodes,
    inventory.stockout_lost_sales,
    inventory.inventory_turnover,
    inventory.daily_stock_value,
    inventory.stock_shrinkage,
    inventory.replenishment_orders,
    inventory.stock_transfers,
    inventory.dead_stock,
    inventory.smoothed_demand,
    returns.returns_fact,
    returns.return_patterns,
    returns.return_rate_by_sale_month,
    returns.supplier_scorecard,
    customers.rfm_scores,
    customers.rfm_segment_summary,
    customers.rfm_weekly_history,
    customers.rfm_segment_migration,
    customers.approx_rfm_scores,
    customers.cohort_retention,
    customers.lapsed_members,
    customers.customer_360,
    marketing.channel_conversion,
    marketing.conversion_within_7_days,
    marketing.visit_funnel,
    marketing.last_touch_attribution,
    marketing.markov_channel_attribution,
    marketing.product_browse_rank,
    marketing.approx_unique_visitors,
    marketing.approx_channel_conversion,
    marketing.approx_heavy_hitters,
    baskets.basket_pairs,
    baskets.frequent_product_sets,
    baskets.product_affinity_groups,
    audits.sales_validation,
    audits.sales_key_conflicts,
    audits.foreign_key_audit,
    audits.returns_audit,
    audits.excess_refunds,
    audits.member_last_purchase_audit,
    audits.member_reidentification_risk,
    audits.gold_sales_reconciliation,
    audits.daily_volume_alerts,
    audits.source_column_profile,
    updates.sales_fact_upsert,
    updates.customer_dimension_upsert,
    updates.current_stock_upsert,
    updates.daily_sales_incremental_refresh,
    updates.customer_history,
    updates.sales_by_member_profile_at_sale,
    deliveries.csv_schema_discovery,
    deliveries.csv_sales_ingest,
    deliveries.csv_product_upsert,
    learning.member_clusters,
    learning.churn_prediction,
    learning.return_prediction,
    learning.demand_forecast,
    learning.product_recommendations,
)

JOBS: dict[str, Callable[..., DataFrame]] = {job.__name__: job for job in _ALL_JOBS}
