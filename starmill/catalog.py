"""Registry of all jobs by name. Each job takes a SparkSession and an input directory, and returns a DataFrame."""

from starmill.learning.complaints import review_complaint_themes
from starmill.learning.delivery_days import predict_delivery_days
from starmill.learning.demand import forecast_category_demand
from starmill.learning.low_reviews import predict_low_reviews
from starmill.learning.positions import delivery_hub_sites, robust_zip_centres
from starmill.learning.product_categories import predict_product_categories
from starmill.learning.recommendations import recommend_products
from starmill.plans.jobs import (
    build_dim_date,
    build_dim_products,
    build_fact_order_items,
    clean_categories,
    clean_customers,
    clean_geolocation,
    clean_order_items,
    clean_orders,
    clean_payments,
    clean_products,
    clean_reviews,
    clean_sellers,
)
from starmill.quality.categories import (
    approx_category_medians,
    category_medians,
    category_translation_coverage,
)
from starmill.quality.identities import buyer_identity_groups
from starmill.quality.keys import (
    foreign_key_violations,
    primary_key_violations,
    required_value_violations,
    review_id_conflicts,
)
from starmill.quality.loads import account_for_order_lines, preview_upsert_outcomes
from starmill.quality.orders import (
    order_timeline_faults,
    payment_reconciliation,
    stale_order_times,
)
from starmill.quality.places import (
    city_spelling_variants,
    geolocation_outliers,
    match_misspelt_cities,
    zip_coverage,
)
from starmill.quality.profile import approx_dominant_keys, source_column_profile
from starmill.reports.buyers import (
    approx_distinct_buyers,
    buyer_cohort_retention,
    buyer_value_scores,
)
from starmill.reports.delivery import (
    approx_delivery_quantiles,
    delivery_performance_by_state,
    open_order_backlog,
    review_score_by_delay,
)
from starmill.reports.freight import freight_by_distance, state_freight_flows
from starmill.reports.mart import star_sales_mart
from starmill.reports.orders import (
    order_summary,
    payment_mix_by_month,
    products_bought_together,
)
from starmill.reports.published import (
    quarter_revenue_by_category,
    star_quarter_comparison,
)
from starmill.reports.revenue import (
    category_revenue_subtotals,
    revenue_by_month_and_weekend,
    top_products_per_category,
    trailing_category_revenue,
)
from starmill.reports.sellers import seller_revenue_concentration, seller_scorecard
from starmill.sources.jobs import (
    check_required_sources,
    extract_source_files,
    quarantine_bad_records,
    read_review_files,
)
from starmill.streaming.fact import stream_fact_order_items
from starmill.streaming.orders import (
    stream_daily_orders,
    stream_order_files,
    stream_order_status,
)
from starmill.streaming.payments import stream_payment_matching
from starmill.streaming.reviews import stream_review_scores
from starmill.streaming.zip_centres import stream_zip_centres
from starmill.warehouse.address_history import customer_address_history
from starmill.warehouse.held_lines import release_quarantined_lines
from starmill.warehouse.jobs import (
    stage_geolocation_to_database,
    stage_star_models,
    warehouse_change_feed,
    warehouse_full_load,
    warehouse_incremental_loads,
    warehouse_load_audit,
    warehouse_load_from_files,
    warehouse_quarantine_reasons,
    warehouse_rerun_unchanged,
    warehouse_restart_after_stop,
    warehouse_strict_publish,
)
from starmill.warehouse.table_jobs import (
    merge_dim_customers,
    merge_dim_date,
    merge_dim_geolocation,
    merge_dim_order_payments,
    merge_dim_orders,
    merge_dim_orders_details,
    merge_dim_product_name,
    merge_dim_products,
    merge_dim_sellers,
    merge_fact_order_items,
)

JOBS_BY_TOPIC = {
    "Reading landed files": (
        extract_source_files,
        check_required_sources,
        read_review_files,
        quarantine_bad_records,
    ),
    "Cleaning and modelling": (
        clean_geolocation,
        clean_customers,
        clean_products,
        clean_sellers,
        clean_reviews,
        clean_payments,
        clean_order_items,
        clean_orders,
        clean_categories,
        build_dim_products,
        build_dim_date,
        build_fact_order_items,
    ),
    "Loading the warehouse": (
        warehouse_load_from_files,
        warehouse_full_load,
        warehouse_incremental_loads,
        warehouse_change_feed,
        warehouse_load_audit,
        warehouse_quarantine_reasons,
        warehouse_rerun_unchanged,
        warehouse_restart_after_stop,
        warehouse_strict_publish,
        stage_star_models,
        stage_geolocation_to_database,
        merge_dim_date,
        merge_dim_geolocation,
        merge_dim_product_name,
        merge_dim_products,
        merge_dim_customers,
        merge_dim_sellers,
        merge_dim_orders,
        merge_dim_orders_details,
        merge_dim_order_payments,
        merge_fact_order_items,
        customer_address_history,
        release_quarantined_lines,
    ),
    "Data quality": (
        primary_key_violations,
        review_id_conflicts,
        foreign_key_violations,
        required_value_violations,
        source_column_profile,
        approx_dominant_keys,
        payment_reconciliation,
        order_timeline_faults,
        stale_order_times,
        category_translation_coverage,
        category_medians,
        approx_category_medians,
        zip_coverage,
        city_spelling_variants,
        match_misspelt_cities,
        geolocation_outliers,
        preview_upsert_outcomes,
        account_for_order_lines,
        buyer_identity_groups,
    ),
    "Reports": (
        revenue_by_month_and_weekend,
        category_revenue_subtotals,
        top_products_per_category,
        trailing_category_revenue,
        order_summary,
        payment_mix_by_month,
        products_bought_together,
        seller_revenue_concentration,
        seller_scorecard,
        buyer_cohort_retention,
        buyer_value_scores,
        approx_distinct_buyers,
        delivery_performance_by_state,
        approx_delivery_quantiles,
        review_score_by_delay,
        open_order_backlog,
        state_freight_flows,
        freight_by_distance,
        quarter_revenue_by_category,
        star_quarter_comparison,
        star_sales_mart,
    ),
    "Streams": (
        stream_order_files,
        stream_order_status,
        stream_daily_orders,
        stream_fact_order_items,
        stream_payment_matching,
        stream_review_scores,
        stream_zip_centres,
    ),
    "Learning": (
        robust_zip_centres,
        delivery_hub_sites,
        predict_delivery_days,
        predict_low_reviews,
        predict_product_categories,
        forecast_category_demand,
        recommend_products,
        review_complaint_themes,
    ),
}
JOBS = {job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs}
