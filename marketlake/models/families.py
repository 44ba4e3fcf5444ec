"""Clustering of tickers by trading behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.domain.bars import with_returns
from marketlake.functions.stats import log_count, has_multiple_values
from marketlake.operators.kmeans import refine_clusters
from marketlake.sources.scratch import materialize

N_CLUSTERS = 3
MIN_BARS = 3
FEATURES = ("volatility", "log_volume", "log_price")


def ticker_clusters(bars: DataFrame) -> DataFrame:
    """Group tickers into three clusters by volatility, liquidity and price level.

    Features are scaled to unit variance. k-means is initialized from volatility terciles, so the
    result is reproducible and never fits worse than that baseline.
    """
    profiles = materialize(
        with_returns(bars)
        .groupBy("ticker")
        .agg(
            F.stddev_samp("daily_return").alias("volatility"),
            F.avg(log_count(F.col("volume"))).alias("log_volume"),
            F.avg(F.log("close_price")).alias("log_price"),
            F.count("*").alias("n_bars"),
        )
        .filter(F.col("n_bars") >= MIN_BARS)
        .drop("n_bars")
    )
    quantiles, *stddevs = profiles.agg(
        F.percentile_approx(
            "volatility", [i / N_CLUSTERS for i in range(1, N_CLUSTERS)]
        ),
        *(
            F.when(has_multiple_values(F.col(name)), F.stddev_pop(name))
            for name in FEATURES
        ),
    ).first()
    scaled_features = [
        F.col(name) / stddev for name, stddev in zip(FEATURES, stddevs) if stddev
    ]
    if not scaled_features:
        return profiles.withColumn("cluster_no", F.lit(0))
    initial_cluster = sum(
        (F.col("volatility") > quantile).cast("int") for quantile in quantiles
    )
    cluster = refine_clusters(
        profiles, scaled_features, start=initial_cluster, k=N_CLUSTERS
    )
    return profiles.withColumn("cluster_no", cluster)
