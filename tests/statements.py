"""Map each job that can be expressed in SQL to its reference query."""

from salesgap.models import forecasters, forecasters_sql, predictors, predictors_sql
from salesgap.plans import (
    accuracy,
    accuracy_sql,
    anchors,
    anchors_sql,
    audits,
    audits_sql,
    dashboards,
    dashboards_sql,
    inputs,
    inputs_sql,
    outlook,
    outlook_sql,
    publishing,
    publishing_sql,
    report,
    report_sql,
    rivalry,
    rivalry_sql,
    sellers,
    sellers_sql,
    series,
    series_sql,
    snapshots,
    snapshots_sql,
    stages,
    stages_sql,
)
from salesgap.streaming import alerts, feed, reports, tables_sql

REFERENCE_SQL_BY_JOB = {
    report.lost_sales_report: report_sql.LOST_SALES_REPORT,
    report.sales_baseline: report_sql.SALES_BASELINE,
    report.weekly_buy_box: report_sql.WEEKLY_BUY_BOX,
    report.lost_sales_point_in_time: report_sql.LOST_SALES_POINT_IN_TIME,
    report.lost_sales_normalised: report_sql.LOST_SALES_NORMALISED,
    publishing.publish_lost_sales: publishing_sql.PUBLISH_LOST_SALES,
    publishing.publish_named_report: publishing_sql.REPORT_AFTER_EACH_WRITE,
    publishing.run_request_validation: publishing_sql.RUN_REQUEST_VALIDATION,
    publishing.publish_requested_weeks: publishing_sql.PUBLISH_REQUESTED_WEEKS,
    publishing.publish_missing_weeks: publishing_sql.PUBLISH_MISSING_WEEKS,
    publishing.republish_late_weeks: publishing_sql.REPUBLISH_LATE_WEEKS,
    publishing.lost_sales_backfill: report_sql.REPORT_FOR_ALL_WEEKS,
    publishing.report_replace_batch: publishing_sql.REPORT_REPLACE_BATCH,
    publishing.report_delete_scope: publishing_sql.REPORT_DELETE_SCOPE,
    publishing.report_create_and_append: publishing_sql.REPORT_CREATE_AND_APPEND,
    publishing.report_replay_with_restart: publishing_sql.REPORT_AFTER_REPLAY,
    inputs.sql_source_query: inputs_sql.MARKETPLACE_ROWS,
    inputs.sales_table_profile: inputs_sql.SALES_TABLE_PROFILE,
    inputs.sales_input_quarantine: inputs_sql.SALES_INPUT_QUARANTINE,
    inputs.buy_box_input_check: inputs_sql.BUY_BOX_INPUT_CHECK,
    inputs.buy_box_share_audit: inputs_sql.BUY_BOX_SHARE_AUDIT,
    inputs.monthly_share_reconciliation: inputs_sql.MONTHLY_SHARE_RECONCILIATION,
    series.latest_sales_snapshot: series_sql.LATEST_SALES_SNAPSHOT,
    series.sales_series_filled: series_sql.SALES_SERIES_FILLED,
    series.sales_forecast: series_sql.SALES_FORECAST,
    series.forecast_horizons: series_sql.FORECAST_HORIZONS,
    series.sales_trailing_mean: series_sql.SALES_TRAILING_MEAN,
    series.sales_series_export: series_sql.SALES_SERIES_EXPORT,
    series.sales_gap_runs: series_sql.SALES_GAP_RUNS,
    series.sales_outlier_weeks: series_sql.SALES_OUTLIER_WEEKS,
    snapshots.snapshot_revisions: snapshots_sql.SNAPSHOT_REVISIONS,
    snapshots.sales_version_history: snapshots_sql.SALES_VERSION_HISTORY,
    snapshots.sales_snapshot_merge: snapshots_sql.SALES_SNAPSHOT_MERGE,
    anchors.anchor_source_mix: anchors_sql.ANCHOR_SOURCE_MIX,
    anchors.imputation_sensitivity: anchors_sql.IMPUTATION_SENSITIVITY,
    anchors.unmatched_product_codes: anchors_sql.UNMATCHED_PRODUCT_CODES,
    accuracy.forecast_backtest: accuracy_sql.FORECAST_BACKTEST,
    accuracy.forecast_vs_later_actuals: accuracy_sql.FORECAST_VS_LATER_ACTUALS,
    accuracy.interpolation_holdout_error: accuracy_sql.INTERPOLATION_HOLDOUT_ERROR,
    audits.report_integrity_audit: audits_sql.REPORT_INTEGRITY_AUDIT,
    audits.report_restatement: audits_sql.REPORT_RESTATEMENT,
    audits.late_share_rerun_list: audits_sql.LATE_SHARE_RERUN_LIST,
    audits.report_replace_preview: audits_sql.REPORT_REPLACE_PREVIEW,
    dashboards.lost_sales_by_seller: dashboards_sql.LOST_SALES_BY_SELLER,
    dashboards.top_products_per_seller: dashboards_sql.TOP_PRODUCTS_PER_SELLER,
    dashboards.storefront_leakage: dashboards_sql.STOREFRONT_LEAKAGE,
    dashboards.lost_sales_rollup: dashboards_sql.LOST_SALES_ROLLUP,
    dashboards.leakage_change_drivers: dashboards_sql.LEAKAGE_CHANGE_DRIVERS,
    outlook.unreported_sales: outlook_sql.UNREPORTED_SALES,
    outlook.leakage_outlook: outlook_sql.LEAKAGE_OUTLOOK,
    outlook.storefront_recovery_curve: outlook_sql.STOREFRONT_RECOVERY_CURVE,
    sellers.buy_box_current_shares: sellers_sql.BUY_BOX_CURRENT_SHARES,
    sellers.buy_box_leaders: sellers_sql.BUY_BOX_LEADERS,
    sellers.seller_tenure_spells: sellers_sql.SELLER_TENURE_SPELLS,
    sellers.seller_name_variants: sellers_sql.SELLER_NAME_VARIANTS,
    sellers.seller_marketplace_presence: sellers_sql.SELLER_MARKETPLACE_PRESENCE,
    rivalry.seller_overlap_pairs: rivalry_sql.SELLER_OVERLAP_PAIRS,
    rivalry.seller_networks: rivalry_sql.SELLER_NETWORKS,
    rivalry.share_transfer_matrix: rivalry_sql.SHARE_TRANSFER_MATRIX,
    forecasters.forecast_window_selection: forecasters_sql.FORECAST_WINDOW_SELECTION,
    forecasters.sales_smoothing_fit: forecasters_sql.SALES_SMOOTHING_FIT,
    predictors.storefront_share_effect: predictors_sql.STOREFRONT_SHARE_EFFECT,
    feed.stream_buy_box_ingest: tables_sql.INGESTED_SHARES,
    feed.stream_feed_monitor: tables_sql.FEED_COUNTS,
    alerts.stream_new_seller_alerts: tables_sql.NEW_SELLER_ALERTS,
    alerts.stream_storefront_loss_alerts: tables_sql.STOREFRONT_LOSS_ALERTS,
    reports.stream_lost_sales: tables_sql.SELLER_TOTALS,
    reports.stream_sales_baseline: tables_sql.CURRENT_ANCHORS,
    reports.stream_report_upsert: tables_sql.LATEST_RUNS,
    stages.scan_sales_history: stages_sql.RAW_SALES,
    stages.date_parse_strict: stages_sql.SALES_DATES,
    stages.cast_measure: stages_sql.TYPED_SALES,
    stages.agg_latest_week: series_sql.LATEST_WEEK,
    stages.filter_latest_snapshot: stages_sql.RAW_LATEST_SNAPSHOT,
    stages.project_series: stages_sql.SPARSE_SERIES,
    stages.agg_series_bounds: stages_sql.SERIES_BOUNDS,
    stages.ts_weekly_calendar: stages_sql.WEEKLY_CALENDAR,
    stages.join_calendar_gap_fill: stages_sql.SALES_ON_CALENDAR,
    stages.ts_future_calendar: stages_sql.FUTURE_CALENDAR,
    stages.union_history_forecast: stages_sql.HISTORY_AND_FORECAST,
    stages.sort_series: stages_sql.HISTORY_AND_FORECAST,
    stages.filter_anchor_week: stages_sql.ANCHOR_WEEK,
    stages.agg_weeks_available: stages_sql.WEEKS_AVAILABLE,
    stages.flag_short_history: report_sql.HISTORY_FLAGS,
    stages.scan_buy_box: stages_sql.RAW_SHARES,
    stages.date_parse_inferred: stages_sql.SHARES_WITH_TIMESTAMPS,
    stages.filter_buy_box_week: stages_sql.RAW_SHARES_FOR_WEEK,
    stages.project_buy_box: stages_sql.RENAMED_SHARES,
    stages.cast_key: stages_sql.PRODUCT_KEYS,
    stages.join_anchor: stages_sql.SHARES_WITH_ANCHORS,
    stages.join_history_flag: stages_sql.SHARES_WITH_FLAGS,
    stages.agg_mean_anchor: stages_sql.MEAN_ANCHOR,
    stages.join_impute_mean: stages_sql.IMPUTED_ANCHORS,
    stages.calc_lost_sales: stages_sql.SHARES_WITH_LOST_SALES,
    stages.project_report: stages_sql.REPORT_COLUMNS,
    stages.stamp_run_date: stages_sql.REPORT_WITH_RUN_DATE,
    stages.date_format_iso: stages_sql.DATES_AS_TEXT,
    stages.agg_distinct_keys: stages_sql.BATCH_KEYS,
    stages.sink_create_if_absent: stages_sql.PUBLISHED_ROWS,
    stages.sink_append: stages_sql.REPORT_AFTER_APPEND,
}
