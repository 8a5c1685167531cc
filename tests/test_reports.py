"""Each report over the stored tables against the DuckDB SQL kept beside its code."""

import pytest

from support import assert_same_rows, duck, table_folder
from ticklake.operators import candles, dedup, indicators, quality, temporal
from ticklake.plans import jobs
from ticklake.sources import landing

CASES = {
    "topic_landing_dedup": (jobs.topic_landing_dedup, landing.TOPIC_LANDING_DEDUP_SQL),
    "gold_dedup": (jobs.gold_dedup, dedup.STORED_CANDLE_DEDUP_SQL),
    "bronze_as_of": (jobs.bronze_as_of, temporal.BRONZE_AS_OF_SQL),
    "candles_5m_rollup": (jobs.candles_5m_rollup, candles.CANDLES_5M_ROLLUP_SQL),
    "candles_hourly_rollup": (jobs.candles_hourly_rollup, candles.CANDLES_HOURLY_ROLLUP_SQL),
    "daily_bars": (jobs.daily_bars, candles.DAILY_BARS_SQL),
    "candles_gap_filled": (jobs.candles_gap_filled, candles.CANDLES_GAP_FILLED_SQL),
    "minute_returns": (jobs.minute_returns, indicators.MINUTE_RETURNS_SQL),
    "rolling_volatility_30m": (jobs.rolling_volatility_30m, indicators.ROLLING_VOLATILITY_30M_SQL),
    "moving_average_20": (jobs.moving_average_20, indicators.MOVING_AVERAGE_20_SQL),
    "ema_close": (jobs.ema_close, indicators.EMA_CLOSE_SQL),
    "top_movers_daily": (jobs.top_movers_daily, indicators.TOP_MOVERS_DAILY_SQL),
    "most_active_tickers": (jobs.most_active_tickers, indicators.MOST_ACTIVE_TICKERS_SQL),
    "volume_spike_alerts": (jobs.volume_spike_alerts, indicators.VOLUME_SPIKE_ALERTS_SQL),
    "intraday_volume_profile": (jobs.intraday_volume_profile, indicators.INTRADAY_VOLUME_PROFILE_SQL),
    "candle_completeness": (jobs.candle_completeness, indicators.CANDLE_COMPLETENESS_SQL),
    "gold_freshness": (jobs.gold_freshness, indicators.GOLD_FRESHNESS_SQL),
    "tick_quality_report": (jobs.tick_quality_report, quality.TICK_QUALITY_REPORT_SQL),
    "gold_invariant_violations": (jobs.gold_invariant_violations, quality.GOLD_INVARIANT_VIOLATIONS_SQL),
    "tick_corrections_report": (jobs.tick_corrections_report, quality.TICK_CORRECTIONS_REPORT_SQL),
    "bronze_replay_report": (jobs.bronze_replay_report, quality.BRONZE_REPLAY_REPORT_SQL),
    "duplicate_message_report": (jobs.duplicate_message_report, quality.DUPLICATE_MESSAGE_REPORT_SQL),
    "offset_gap_report": (jobs.offset_gap_report, quality.OFFSET_GAP_REPORT_SQL),
    "session_activity_bursts": (jobs.session_activity_bursts, temporal.SESSION_ACTIVITY_BURSTS_SQL),
    "price_outlier_ticks": (jobs.price_outlier_ticks, temporal.PRICE_OUTLIER_TICKS_SQL),
    "cross_exchange_spread": (jobs.cross_exchange_spread, temporal.CROSS_EXCHANGE_SPREAD_SQL),
    "reconcile_layers": (jobs.reconcile_layers, jobs.RECONCILE_LAYERS_SQL),
}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    path = table_folder(folder)
    got = job(spark, path)
    assert_same_rows(got, duck(sql, path))
