"""Registry of the jobs exposed by the CLI."""

from shoptrail.models.churn import user_churn_risk
from shoptrail.models.forecast import ad_click_forecast
from shoptrail.models.fraud import click_fraud_scores, score_new_clickers
from shoptrail.models.propensity import session_order_propensity
from shoptrail.models.recommendations import product_recommendations
from shoptrail.models.similar_products import similar_products
from shoptrail.models.tastes import estimate_new_ages, user_age_estimates, user_segments
from shoptrail.plans.ads.attribution import ad_order_attribution, ad_removal_effects
from shoptrail.plans.ads.audience import (
    ad_audience_profile,
    ad_click_rollup,
    ad_reach_frequency,
    approx_ad_overlap,
)
from shoptrail.plans.ads.export import click_log_export
from shoptrail.plans.ads.log_health import (
    ad_click_spikes,
    ad_log_lateness,
    ad_log_offset_audit,
)
from shoptrail.plans.ads.repair import repair_click_totals
from shoptrail.plans.categories.conditions import top_categories_by_condition
from shoptrail.plans.categories.daily import category_daily_merge
from shoptrail.plans.categories.insights import (
    category_conversion,
    category_rank_changes,
    demographic_top_categories,
)
from shoptrail.plans.categories.patterns import (
    frequent_category_sequences,
    frequent_category_sets,
)
from shoptrail.plans.categories.ranking import (
    report_top_categories,
    report_top_category_sessions,
    top_categories,
    top_category_sessions,
)
from shoptrail.plans.categories.visitors import approx_rolling_visitors
from shoptrail.plans.fraud.billing import ad_billable_clicks
from shoptrail.plans.fraud.patterns import ad_area_hopping, fraud_rings
from shoptrail.plans.fraud.rules import (
    ad_rolling_offenders,
    blacklist_merge,
    blacklist_threshold_sweep,
)
from shoptrail.plans.pages.dwell import (
    approx_dwell_quantiles,
    page_avg_dwell,
    report_page_dwell,
)
from shoptrail.plans.pages.navigation import (
    page_click_depth,
    page_entry_exit,
    page_transitions,
    top_page_paths,
)
from shoptrail.plans.pages.value import page_order_probability
from shoptrail.plans.products.baskets import products_bought_together
from shoptrail.plans.products.browsing import (
    product_communities,
    product_importance,
    products_viewed_next,
)
from shoptrail.plans.products.follow_up import payment_delays, retargeting_audience
from shoptrail.plans.products.sales import (
    area_top_products,
    order_line_items,
    seller_area_totals,
)
from shoptrail.plans.search.keywords import (
    approx_frequent_keywords,
    daily_top_keywords,
    search_click_through,
    search_refinements,
)
from shoptrail.plans.search.suggestions import search_suggestions
from shoptrail.plans.sessions.funnel import purchase_funnel
from shoptrail.plans.sessions.robots import robot_sessions
from shoptrail.plans.sessions.summary import (
    session_length_distribution,
    session_sample,
    session_summary,
)
from shoptrail.plans.sessions.visits import user_visits_by_gap
from shoptrail.plans.users.activity import cohort_retention, daily_active_users
from shoptrail.plans.users.buyers import buyer_scores
from shoptrail.plans.users.identities import approx_similar_shoppers, linked_accounts
from shoptrail.plans.users.profiles import user_profile_upsert
from shoptrail.plans.warehouse.cleaning import actions_deduplicate, actions_normalize
from shoptrail.plans.warehouse.load import warehouse_load
from shoptrail.plans.warehouse.quality import action_quality_report
from shoptrail.streaming.archive import (
    ad_blacklist_filter,
    ad_log_archive,
    stream_ad_dedup,
)
from shoptrail.streaming.blacklists import (
    ad_blacklist_detect,
    ad_blacklist_enforced,
    ad_user_click_counters,
)
from shoptrail.streaming.bursts import stream_click_bursts
from shoptrail.streaming.categories import stream_top_categories
from shoptrail.streaming.clean_rankings import stream_clean_top_ads
from shoptrail.streaming.counts import ad_click_counts, approx_ad_reach, area_top_ads
from shoptrail.streaming.dwell import stream_page_dwell
from shoptrail.streaming.expiring_bans import stream_expiring_bans
from shoptrail.streaming.handover import stream_backfill_handover
from shoptrail.streaming.lines import line_counts
from shoptrail.streaming.live import live_feed_serving
from shoptrail.streaming.matches import stream_ad_order_matches
from shoptrail.streaming.release import blacklist_release
from shoptrail.streaming.screening import approx_fraud_screen
from shoptrail.streaming.trends import ad_click_trend, stream_event_time_trend
from shoptrail.streaming.unpaid import stream_unpaid_orders

JOBS = (
    # Warehouse
    actions_normalize,
    actions_deduplicate,
    warehouse_load,
    action_quality_report,
    # Categories
    top_categories_by_condition,
    category_daily_merge,
    category_conversion,
    category_rank_changes,
    demographic_top_categories,
    frequent_category_sets,
    frequent_category_sequences,
    top_categories,
    top_category_sessions,
    report_top_categories,
    report_top_category_sessions,
    approx_rolling_visitors,
    # Sessions
    purchase_funnel,
    robot_sessions,
    session_summary,
    session_length_distribution,
    session_sample,
    user_visits_by_gap,
    # Pages
    page_avg_dwell,
    approx_dwell_quantiles,
    report_page_dwell,
    page_transitions,
    page_entry_exit,
    top_page_paths,
    page_click_depth,
    page_order_probability,
    # Users
    daily_active_users,
    cohort_retention,
    buyer_scores,
    linked_accounts,
    approx_similar_shoppers,
    user_profile_upsert,
    # Products
    products_bought_together,
    products_viewed_next,
    product_importance,
    product_communities,
    order_line_items,
    area_top_products,
    seller_area_totals,
    payment_delays,
    retargeting_audience,
    # Search
    daily_top_keywords,
    search_click_through,
    approx_frequent_keywords,
    search_refinements,
    search_suggestions,
    # Ads
    ad_order_attribution,
    ad_removal_effects,
    ad_click_rollup,
    ad_reach_frequency,
    ad_audience_profile,
    approx_ad_overlap,
    click_log_export,
    ad_log_offset_audit,
    ad_log_lateness,
    ad_click_spikes,
    repair_click_totals,
    # Fraud
    ad_billable_clicks,
    ad_area_hopping,
    fraud_rings,
    blacklist_merge,
    blacklist_threshold_sweep,
    ad_rolling_offenders,
    # Streaming
    ad_log_archive,
    ad_blacklist_filter,
    stream_ad_dedup,
    ad_blacklist_enforced,
    blacklist_release,
    ad_blacklist_detect,
    ad_user_click_counters,
    stream_click_bursts,
    stream_top_categories,
    stream_clean_top_ads,
    ad_click_counts,
    area_top_ads,
    approx_ad_reach,
    stream_page_dwell,
    stream_expiring_bans,
    stream_backfill_handover,
    line_counts,
    live_feed_serving,
    stream_ad_order_matches,
    approx_fraud_screen,
    ad_click_trend,
    stream_event_time_trend,
    stream_unpaid_orders,
    # Models
    user_churn_risk,
    ad_click_forecast,
    click_fraud_scores,
    score_new_clickers,
    session_order_propensity,
    product_recommendations,
    similar_products,
    user_segments,
    user_age_estimates,
    estimate_new_ages,
)
