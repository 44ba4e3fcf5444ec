"""Tests for models and estimates: holdout accuracy, look-ahead bias and limited training data."""

import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.domain.market_data import open_market_data
from marketlake.models import forecasts, labels
from marketlake.models.families import FEATURES
from marketlake.models.queries import (
    direction_forecast,
    sentiment_label_model,
    ticker_clusters,
    topic_return_model,
    volume_forecast,
)
from marketlake.plans.queries import load_dim_topics
from marketlake.reports.queries import approx_ticker_coverage, approx_volume_quantiles
from marketlake.reports.trading import QUANTILES
from marketlake.schemas import DIM_COMPANIES, FACT_CANDLES, NEWS_FEED
from tests.builders import (
    candle,
    day,
    frame,
    news_item,
    mention,
    tag,
    company_version,
    write_dataset,
)
from tests.compare import assert_same_rows, collect_rows


def to_pandas(df):
    return df.toArrow().to_pandas()


def roc_auc(scores, outcomes) -> float:
    n_pos, n_neg = outcomes.sum(), (~outcomes).sum()
    return (scores.rank()[outcomes].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


@pytest.fixture(scope="module", params=["sample", "made_up"])
def market_dir(request, spark, sample_dir, tmp_path_factory) -> str:
    """Return the path to the sample dataset or a synthetic one with 60 tickers.

    The synthetic data has momentum, noisy volumes, a stock split and a constant-price ticker.
    """
    if request.param == "sample":
        return sample_dir
    rng, candles = random.Random(10), []
    for company_id in range(60):
        close = 5.0 + company_id
        daily_return = 0.0
        volatility = company_id / 2_000
        for offset in range(-180, -95):
            daily_return = 0.4 * daily_return + rng.gauss(0, volatility)
            close *= 0.1 if (company_id, offset) == (7, -150) else 1 + daily_return
            volume = int(rng.lognormvariate(company_id / 5, 1)) - 2
            candles.append(
                candle(
                    len(candles), company_id, offset, close_price=close, volume=volume
                )
            )
    tables = {
        DIM_COMPANIES: [company_version(n, f"T{n}") for n in range(60)],
        FACT_CANDLES: candles,
    }
    return write_dataset(tmp_path_factory.mktemp("market"), tables)


def test_direction_forecast_matches_or_beats_last_return_baseline(spark, market_dir):
    bars_pdf = to_pandas(open_market_data(spark, market_dir).daily_bars()).sort_values(
        "trade_date"
    )
    bars_pdf["last_return"] = bars_pdf.groupby("ticker")["close_price"].pct_change()
    forecast_pdf = to_pandas(direction_forecast(spark, market_dir))
    expected_pdf = bars_pdf[
        (bars_pdf["trade_date"] >= date(2024, 11, 1)) & bars_pdf["last_return"].notna()
    ]
    assert len(forecast_pdf) == len(expected_pdf)
    assert forecast_pdf["p_up"].between(0, 1).all()

    labelled_pdf = forecast_pdf.dropna().merge(bars_pdf)
    went_up = labelled_pdf["went_up"].astype(bool)
    baseline_auc = roc_auc(labelled_pdf["last_return"], went_up)
    assert roc_auc(labelled_pdf["p_up"], went_up) >= baseline_auc - 0.02
    assert ((labelled_pdf["p_up"] - went_up) ** 2).mean() <= 0.255


@pytest.mark.parametrize(
    "query", [direction_forecast, volume_forecast, sentiment_label_model]
)
def test_models_run_after_load_in_same_session(spark, sample_dir, query):
    load_dim_topics(spark, sample_dir)
    assert len(to_pandas(query(spark, sample_dir))) > 0


def test_volume_forecast_beats_naive_baseline(spark, market_dir):
    bars_pdf = to_pandas(open_market_data(spark, market_dir).daily_bars())
    forecast_pdf = to_pandas(volume_forecast(spark, market_dir))
    assert (
        np.isfinite(forecast_pdf["forecast"]) & (forecast_pdf["forecast"] >= 0)
    ).all()
    log_volumes = np.log1p(
        forecast_pdf.dropna()
        .merge(bars_pdf)[["forecast", "volume", "next_volume"]]
        .clip(0)
    )
    mae = log_volumes.sub(log_volumes["next_volume"], axis=0).abs().mean()
    assert mae["forecast"] <= 0.9 * mae["volume"]


def write_random_walk_dataset(data_dir, n_days: int, changed_from: int = 99) -> str:
    rng = random.Random(8)
    candles = [
        candle(
            offset,
            1,
            offset,
            close_price=rng.uniform(9, 11) * (5 if offset >= changed_from else 1),
            volume=rng.randrange(-10, 1_000) * (5 if offset >= changed_from else 1),
        )
        for offset in range(n_days)
    ]
    return write_dataset(
        data_dir, {DIM_COMPANIES: [company_version(1, "AAA")], FACT_CANDLES: candles}
    )


@pytest.fixture(params=[forecasts.direction_forecast, forecasts.volume_forecast])
def forecast(request, spark):
    """Return each forecast model as a callable taking a dataset directory and a cut-off date."""
    return lambda data_dir, cut_off: request.param(
        open_market_data(spark, data_dir).daily_bars(), cut_off
    )


def test_forecast_has_no_look_ahead_bias(tmp_path, forecast):
    def forecast_through_day_34(data_dir):
        rows = collect_rows(forecast(data_dir, cut_off=day(30)))
        return [
            (trade_date, value)
            for _, trade_date, _, value in rows
            if trade_date <= day(34)
        ]

    expected = forecast_through_day_34(write_random_walk_dataset(tmp_path / "a", 35))
    assert len(expected) == 5
    assert_same_rows(
        forecast_through_day_34(
            write_random_walk_dataset(tmp_path / "b", 50, changed_from=35)
        ),
        expected,
    )


@pytest.mark.parametrize("n_days_to_learn", [0, 3])
def test_forecast_handles_little_or_no_training_data(
    tmp_path, forecast, n_days_to_learn
):
    rows = collect_rows(
        forecast(write_random_walk_dataset(tmp_path, 6), cut_off=day(n_days_to_learn))
    )
    assert len(rows) == 6 - max(n_days_to_learn, 1)
    assert all(np.isfinite(row[-1]) and row[-1] >= 0 for row in rows)


@pytest.mark.parametrize("step", [-1, 0, 1])
def test_forecast_handles_constant_training_target(tmp_path, forecast, step):
    candles = [
        candle(offset, 1, offset, close_price=50.0 + step * offset, volume=step)
        for offset in range(8)
    ]
    candles.append(candle(8, 1, 8, close_price=1e-300, volume=2**62))
    data_dir = write_dataset(
        tmp_path, {DIM_COMPANIES: [company_version(1, "AAA")], FACT_CANDLES: candles}
    )
    predictions = [row[-1] for row in collect_rows(forecast(data_dir, cut_off=day(6)))]
    assert predictions == pytest.approx([max(step, 0)] * 3)


def test_topic_effects_match_ridge_regression_solution(spark, tmp_path):
    closes = {1: [10.0, 11.0, None, 22.0], 2: [10.0, 5.0, 5.0, 5.0]}
    candles = [
        candle(10 * company_id + offset, company_id, offset, close_price=close)
        for company_id, series in closes.items()
        for offset, close in enumerate(series)
        if close
    ]
    mentions = [mention("AAA", "n/a"), mention("BBB"), mention("BBB"), mention("ZZZ")]
    items = [
        news_item(
            1, 0, topics=[tag("Oil"), tag("Oil"), tag("Gas")], ticker_sentiment=mentions
        ),
        news_item(2, 1, topics=[tag("Oil", "1")], ticker_sentiment=[mention("AAA")]),
        news_item(3, 3, topics=[tag("After the last bar")], ticker_sentiment=mentions),
        news_item(
            4, -1, topics=[tag("Before the first bar")], ticker_sentiment=mentions
        ),
    ]
    versions = [company_version(1, "AAA"), company_version(2, "BBB")]
    tables = {DIM_COMPANIES: versions, FACT_CANDLES: candles, NEWS_FEED: items}

    x = 0.125 * np.array([[1, 0.5], [1, 0.5], [1, 0]])
    y = np.array([0.1, -0.5, 1.0])
    oil_coef, gas_coef = np.linalg.solve(x.T @ x + np.eye(2), x.T @ y).tolist()
    effects_df = topic_return_model(spark, write_dataset(tmp_path, tables))
    assert_same_rows(
        collect_rows(effects_df), [("Oil", 3, oil_coef), ("Gas", 2, gas_coef)]
    )


def test_label_model_beats_majority_class_baseline(spark, sample_dir):
    labelled_pdf = to_pandas(sentiment_label_model(spark, sample_dir)).dropna(
        subset="given_label"
    )
    accuracy = (labelled_pdf["given_label"] == labelled_pdf["predicted_label"]).mean()
    assert (
        accuracy
        >= labelled_pdf["given_label"].value_counts(normalize=True).max() + 0.15
    )


@pytest.mark.parametrize(
    ("known", "expected"),
    [([], None), ([""], ""), (["Up"], "Up"), (["Up", "Down"], "Down")],
)
def test_label_model_uses_full_text_and_no_other_features(spark, known, expected):
    train_items = [
        news_item(
            n, title="news", summary=f"goes {label}", overall_sentiment_label=label
        )
        for n, label in enumerate(known)
    ]
    long_text = {"title": None, "summary": "news goes " * 5_000 + "DOWN"}
    holdout_items = [
        news_item(8, overall_sentiment_label=None, **long_text),
        news_item(
            9,
            on=5,
            overall_sentiment_label="Unseen",
            overall_sentiment_score=1.0,
            **long_text,
        ),
    ]
    feed_df = frame(NEWS_FEED, train_items + holdout_items * 2)
    predictions = collect_rows(labels.sentiment_label_model(feed_df, cut_off=day(5)))
    assert sorted(predictions) == [(8, None, expected), (9, "Unseen", expected)]


def test_clusters_converge_and_beat_volatility_tercile_baseline(spark, market_dir):
    tickers_pdf = to_pandas(ticker_clusters(spark, market_dir)).sort_values(
        "volatility"
    )
    points = tickers_pdf[list(FEATURES)].to_numpy() / tickers_pdf[
        list(FEATURES)
    ].to_numpy().std(axis=0)
    assignments = tickers_pdf["cluster_no"].to_numpy()
    clusters = [points[assignments == cluster_no] for cluster_no in range(3)]

    def compute_inertia(groups):
        return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)

    sq_distances = [
        ((points - cluster.mean(axis=0)) ** 2).sum(axis=1) for cluster in clusters
    ]
    assert set(assignments) == {0, 1, 2}
    assert (np.argmin(sq_distances, axis=0) == assignments).mean() >= 0.98
    assert compute_inertia(clusters) <= compute_inertia(np.array_split(points, 3))


def test_tickers_with_identical_features_form_one_cluster(spark, tmp_path):
    candles = [
        candle(10 * n + offset, n, offset)
        for n in (1, 2, 3)
        for offset in range(min(n + 1, 3))
    ]
    versions = [company_version(n, f"T{n}") for n in (1, 2, 3)]
    data_dir = write_dataset(tmp_path, {DIM_COMPANIES: versions, FACT_CANDLES: candles})
    clusters_df = ticker_clusters(spark, data_dir).select("ticker", "cluster_no")
    assert sorted(collect_rows(clusters_df)) == [("T2", 0), ("T3", 0)]


def test_volume_quantiles_are_observed_values_within_rank_tolerance(spark, tmp_path):
    volumes = np.random.default_rng(9).lognormal(10, 3, 60_000).astype(int) - 50
    candles = [candle(n, 1, volume=volume) for n, volume in enumerate(volumes.tolist())]
    tables = {
        DIM_COMPANIES: [company_version(1, "AAA", industry_sector=None)],
        FACT_CANDLES: candles,
    }
    (row,) = approx_volume_quantiles(spark, write_dataset(tmp_path, tables)).collect()
    assert row[:3] == (None, date(2025, 3, 1), 60_000)
    for name, probability in QUANTILES.items():
        assert row[name] in volumes
        assert (volumes < row[name]).mean() <= probability + 0.002
        assert (volumes <= row[name]).mean() >= probability - 0.002


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_coverage_estimates_are_close_to_exact_counts(spark, request, data):
    data_dir = request.getfixturevalue(data)
    mentions_df = open_market_data(spark, data_dir).mentions()
    months = F.array(F.trunc(F.to_date("published_at"), "month"), F.lit(None))
    exact_counts_df = (
        mentions_df.withColumn("month_start", F.explode(months))
        .groupBy("source_name", "month_start")
        .agg(F.count("*"), F.count_distinct("ticker"), F.count_distinct("url"))
    )
    expected = {row[:2]: row[2:] for row in collect_rows(exact_counts_df)}
    estimated = {
        row[:2]: row[2:]
        for row in collect_rows(approx_ticker_coverage(spark, data_dir))
    }
    assert estimated.keys() == expected.keys()
    for key, (n_mentions, *distinct_counts) in estimated.items():
        assert n_mentions == expected[key][0]
        assert distinct_counts == pytest.approx(
            list(expected[key][1:]), rel=0.05, abs=2
        )
