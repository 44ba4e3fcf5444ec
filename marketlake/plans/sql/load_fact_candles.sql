-- uses: loading_bars
SELECT seq, company_id, batch_date, volume, vwap, open_price, close_price, high_price, low_price,
    epoch_ms, n_trades, is_otc
FROM loading_bars
