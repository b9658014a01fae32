"""Map each plan that can be expressed in SQL to its reference query."""

from tillflow.plans import (
    changes,
    changes_sql,
    dashboard,
    dashboard_sql,
    logs,
    logs_sql,
    rebuilds,
    sales,
    sales_sql,
    search,
    search_sql,
    trade,
    trade_sql,
    traffic,
    traffic_sql,
    warehouse,
    warehouse_sql,
)

REFERENCE_SQL = {
    warehouse.product_end_to_end: warehouse_sql.DAILY_PRODUCT_METRICS,
    logs.log_archive_job: logs_sql.ARCHIVED_LINES,
    logs.log_split_job: logs_sql.SPLIT_LOG,
    logs.token_count_job: logs_sql.TOKEN_COUNTS,
    logs.log_topic_sql_view: logs_sql.PAGE_WINDOWS,
    logs.log_parse_records: logs_sql.TYPED_RECORDS,
    logs.log_dirty_lines: logs_sql.DIRTY_LINES,
    logs.impression_records: logs_sql.IMPRESSIONS,
    logs.new_flag_backfill: logs_sql.REPAIRED_FLAGS,
    logs.launch_stats: logs_sql.LAUNCH_STATS,
    traffic.unique_visit_job: traffic_sql.UNIQUE_VISITS,
    traffic.bounce_job: traffic_sql.BOUNCES,
    traffic.visitor_stats_job: traffic_sql.VISITOR_STATS,
    traffic.traffic_end_to_end: traffic_sql.DAILY_TRAFFIC,
    traffic.late_page_audit: traffic_sql.LATE_PAGES,
    traffic.page_stats_on_time: traffic_sql.ON_TIME_PAGE_STATS,
    traffic.visit_sessions: traffic_sql.VISITS,
    traffic.landing_page_bounces: traffic_sql.LANDING_PAGE_BOUNCES,
    traffic.device_retention: traffic_sql.DEVICE_RETENTION,
    traffic.traffic_drilldown: traffic_sql.TRAFFIC_DRILLDOWN,
    traffic.purchase_funnel: traffic_sql.PURCHASE_FUNNEL,
    traffic.impression_click_through: traffic_sql.CLICK_THROUGH,
    traffic.page_purchase_chance: traffic_sql.PURCHASE_PROBABILITY,
    traffic.device_user_identity: traffic_sql.DEVICE_IDENTITIES,
    search.keyword_stats_job: search_sql.KEYWORD_STATS,
    search.search_end_to_end: search_sql.DAILY_TOP_WORDS,
    search.search_phrase_words: search_sql.PHRASE_WORDS,
    search.keyword_scores_all_sources: search_sql.WORD_SCORES,
    search.search_word_outcomes: search_sql.WORD_OUTCOMES,
    changes.change_capture_job: changes_sql.ENVELOPES,
    changes.snapshot_capture_job: changes_sql.BRAND_CHANGES,
    changes.brand_changelog_job: changes_sql.CURRENT_BRANDS,
    changes.change_routing_job: changes_sql.ROUTING_JOURNAL,
    changes.dimension_sync_job: changes_sql.DIMENSION_CELLS,
    changes.user_dimension_upsert_stream: changes_sql.CURRENT_USERS,
    changes.order_lines_live_lookup: changes_sql.PRICED_LINES,
    changes.sku_dimension_upsert: changes_sql.CURRENT_SKUS,
    changes.current_route_rules: changes_sql.CURRENT_RULES,
    changes.dimension_table_definitions: changes_sql.DIMENSION_COLUMNS,
    changes.routing_replay: changes_sql.ROUTING_OUTCOMES,
    changes.order_current_state: changes_sql.CURRENT_ORDERS,
    changes.sku_current_state: changes_sql.SKUS_ON_SALE,
    changes.order_facts_typed: changes_sql.TYPED_ORDERS,
    changes.sku_price_history: changes_sql.PRICE_PERIODS,
    changes.change_feed_audit: changes_sql.BROKEN_CHAINS,
    changes.order_status_flow: changes_sql.STATUS_TRANSITIONS,
    trade.order_wide_job: trade_sql.WIDE_ORDERS,
    trade.payment_wide_job: trade_sql.WIDE_PAYMENTS,
    trade.province_stats_job: trade_sql.PROVINCE_STATS,
    trade.product_stats_job: trade_sql.PRODUCT_STATS,
    trade.product_stats_by_arrival: trade_sql.PRODUCT_STATS_BY_ARRIVAL,
    trade.trending_skus_stream: trade_sql.TRENDING_SKUS,
    trade.unpaid_orders_stream: trade_sql.UNPAID_ORDERS,
    trade.live_sales_ticker: trade_sql.SALES_BY_MINUTE,
    trade.payment_topic_round_trip: trade_sql.PAYMENT_MESSAGES,
    trade.order_line_backfill: trade_sql.ORDER_LINES,
    trade.product_measures: trade_sql.SKU_EVENTS,
    trade.summary_late_data_repair: trade_sql.REPAIRED_PROVINCE_DAYS,
    warehouse.trade_end_to_end: warehouse_sql.DAILY_PROVINCE_SALES,
    rebuilds.order_wide_backfill: trade_sql.WIDE_ORDERS,
    rebuilds.payment_wide_backfill: trade_sql.WIDE_PAYMENTS,
    rebuilds.visitor_stats_backfill: traffic_sql.VISITOR_STATS,
    rebuilds.keyword_stats_backfill: search_sql.KEYWORD_STATS,
    rebuilds.product_stats_backfill: trade_sql.PRODUCT_STATS,
    rebuilds.province_stats_backfill: trade_sql.PROVINCE_STATS,
    rebuilds.province_stats_by_order_total: trade_sql.PROVINCE_STATS_BY_ORDER_TOTAL,
    dashboard.gmv: dashboard_sql.GMV,
    dashboard.province_amounts: dashboard_sql.PROVINCE_AMOUNTS,
    dashboard.top_brands: dashboard_sql.TOP_BRANDS,
    dashboard.top_categories: dashboard_sql.TOP_CATEGORIES,
    dashboard.top_products: dashboard_sql.TOP_PRODUCTS,
    dashboard.top_keywords: dashboard_sql.TOP_KEYWORDS,
    dashboard.visitors_by_flag: dashboard_sql.VISITORS_BY_FLAG,
    dashboard.visitor_comparison: dashboard_sql.VISITOR_COMPARISON,
    dashboard.visitors_by_hour: dashboard_sql.VISITORS_BY_HOUR,
    dashboard.hourly_series: dashboard_sql.HOURLY_SERIES,
    sales.order_amount_bases: sales_sql.AMOUNT_BASES,
    sales.order_click_attribution: sales_sql.CLICK_ATTRIBUTION,
    sales.sku_conversion: sales_sql.SKU_CONVERSION,
    sales.live_join_losses: sales_sql.LIVE_JOIN_LOSSES,
    sales.join_loss_audit: sales_sql.JOIN_LOSSES,
    sales.order_total_reconciliation: sales_sql.UNRECONCILED_ORDERS,
    sales.payment_delay_percentiles: sales_sql.PAYMENT_DELAYS,
    sales.sales_by_age_and_gender: sales_sql.SALES_BY_AGE_AND_GENDER,
    sales.brand_refunds_and_reviews: sales_sql.BRAND_REFUNDS_AND_REVIEWS,
    sales.top_skus_per_category: sales_sql.TOP_SKUS_PER_CATEGORY,
    sales.bought_together: sales_sql.CO_PURCHASED_SKUS,
    sales.sku_action_enrichment: sales_sql.ENRICHED_ACTIONS,
}
