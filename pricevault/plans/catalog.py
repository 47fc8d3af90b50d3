"""Reports by name, for the command line: each takes (spark, tables_dir)."""

from __future__ import annotations

from pricevault.plans import analysis, deliveries, gold, pages, requests, silver, timeline

REPORTS = {
    fn.__name__: fn
    for fn in (
        gold.gold_latest, gold.gold_as_of, gold.latest_quote_per_symbol, gold.filter_period, gold.filter_watchlist,
        gold.period_quotes, gold.period_summary, gold.symbol_coverage, gold.market_breadth, gold.close_gap_report,
        silver.silver_history, silver.business_key, silver.initial_version, silver.key_version_index,
        silver.filter_key_contains, silver.filter_key_equals, silver.latest_version, silver.latest_rows_join,
        silver.sort_date_symbol, silver.sort_date_version, silver.top_version_for_key, silver.preview_recent,
        silver.union_batches, silver.distinct_keys, silver.daily_batches, silver.next_version,
        silver.classify_new_or_seen,
        deliveries.current_bronze_listing, deliveries.delivery_summary, deliveries.utc_epoch_seconds,
        deliveries.partition_labels, deliveries.bronze_arrival_check, deliveries.late_corrections,
        deliveries.misfiled_rows, deliveries.missing_symbol_days, deliveries.redelivery_changes,
        deliveries.duplicate_keys_in_delivery, deliveries.top_redelivered_keys,
        deliveries.approx_distinct_keys_by_day, deliveries.approx_lateness_quantiles,
        deliveries.change_consistency_check,
        requests.watchlist_check, requests.request_rejects, requests.resolve_periods, requests.request_plan,
        pages.pages_to_cells, pages.cells_to_quotes, pages.quote_rejects, pages.normalize_prices,
        pages.split_change, pages.normalize_amounts, pages.parse_trade_dates, pages.coerce_integers,
        pages.coerce_floats, pages.coerce_timestamps, pages.duplicate_pages, pages.page_gold_mismatches,
        timeline.quote_timeline, timeline.intraday_moves, timeline.adjusted_closes,
        analysis.extract_audit, analysis.restated_reports, analysis.backfill_plan,
        analysis.watchlist_correlations, analysis.watchlist_vs_market, analysis.price_indicators,
    )
}
