"""The batch queries of the library by name, for the tests."""

from __future__ import annotations

from segmint.plans import backtest, odds, players, progress, reels, rewards, segmentation, tokens

BATCH_QUERIES = {
    "peak_window": segmentation.run_peak_window,
    "daily_purchase_grid": segmentation.run_daily_purchase_grid,
    "rolling_window_totals": segmentation.run_rolling_window_totals,
    "play_scores": segmentation.run_play_scores,
    "score_bands": segmentation.run_score_bands,
    "effort_scores": segmentation.run_effort_scores,
    "churn_cohorts": segmentation.run_churn_cohorts,
    "loyalty_overrides": segmentation.run_loyalty_overrides,
    "segment_population": segmentation.run_segment_population,
    "classify_by_rules": segmentation.run_classify_by_rules,
    "apply_overrides": segmentation.run_apply_overrides,
    "segment_users": segmentation.run_segment_users,
    "segment_size_report": segmentation.run_segment_size_report,
    "user_buckets": segmentation.run_user_buckets,
    "bet_histogram": backtest.run_bet_histogram,
    "weighted_median_ratio": backtest.run_weighted_median_ratio,
    "backtest_segments": backtest.run_backtest_segments,
    "backtest_progress_report": backtest.run_backtest_progress_report,
    "backtest_level_share": backtest.run_backtest_level_share,
    "backtest_top_progress": backtest.run_backtest_top_progress,
    "backtest_ratio_spread": backtest.run_backtest_ratio_spread,
    "level_quantiles": backtest.run_level_quantiles,
    "ratio_deciles": backtest.run_ratio_deciles,
    "approx_segment_medians": backtest.run_approx_segment_medians,
    "profile_purchases": backtest.run_profile_purchases,
    "bet_ratios": rewards.run_bet_ratios,
    "scan_period": rewards.run_scan_period,
    "event_draws": rewards.run_event_draws,
    "expand_bundles": rewards.run_expand_bundles,
    "expand_spin_odds": rewards.run_expand_spin_odds,
    "milestone_levels": rewards.run_milestone_levels,
    "daily_cap": rewards.run_daily_cap,
    "bonus_rewards": rewards.run_bonus_rewards,
    "level_rewards": rewards.run_level_rewards,
    "spin_rewards": rewards.run_spin_rewards,
    "purchase_rewards": rewards.run_purchase_rewards,
    "pool_slots": rewards.run_pool_slots,
    "reward_ledger": rewards.run_reward_ledger,
    "daily_grants": rewards.run_daily_grants,
    "claim_counts": rewards.run_claim_counts,
    "reward_totals": rewards.run_reward_totals,
    "write_reward_periods": rewards.run_write_reward_periods,
    "play_sessions": players.run_play_sessions,
    "play_around_purchases": players.run_play_around_purchases,
    "payer_retention": players.run_payer_retention,
    "tune_spin_odds": odds.run_tune_spin_odds,
    "derive_thresholds": progress.run_derive_thresholds,
    "cumulative_medals": progress.run_cumulative_medals,
    "progression": progress.run_progression,
    "stage_distribution": progress.run_stage_distribution,
    "pool_presence_histogram": progress.run_pool_presence_histogram,
    "pool_positive_stats": progress.run_pool_positive_stats,
    "pool_mean_pivot": progress.run_pool_mean_pivot,
    "purchase_tokens": tokens.run_purchase_tokens,
    "spin_tokens": tokens.run_spin_tokens,
    "rankup_token_table": tokens.run_rankup_token_table,
    "rankup_tokens": tokens.run_rankup_tokens,
    "token_ledger": tokens.run_token_ledger,
    "active_wagers": tokens.run_active_wagers,
    "hot_user_share": tokens.run_hot_user_share,
    "payout_report": tokens.run_payout_report,
    "discount_report": tokens.run_discount_report,
    "token_settings_checks": tokens.run_token_settings_checks,
    "export_rankup_tokens": tokens.run_export_rankup_tokens,
    "expected_reel_value": reels.run_expected_reel_value,
    "rescale_reel_values": reels.run_rescale_reel_values,
    "snap_reel_values": reels.run_snap_reel_values,
    "class_max_values": reels.run_class_max_values,
}
