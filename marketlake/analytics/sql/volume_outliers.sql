-- uses: daily_bars
SELECT ticker, trade_date, volume, avg(volume) OVER baseline AS mean_volume,
    stddev_samp(volume) OVER baseline AS sd_volume, (volume - mean_volume) / sd_volume AS z_score
FROM daily_bars
WINDOW baseline AS (
    PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING
)
QUALIFY bar_no > 20 AND min(volume) OVER baseline < max(volume) OVER baseline AND abs(z_score) > 3
