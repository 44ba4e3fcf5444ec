"""Company dimension versioning and the lookups that resolve a fact's `company_id`."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.dedupe import last_per_key
from marketlake.operators.joins import lookup_join
from marketlake.operators.ordered import SplitWindow, as_of_join
from marketlake.sources.scratch import materialize

VERSION_ORDER = ("loaded_at", "company_id")

# Takes rows with `ticker`, `seq` and `batch_date`, and the company dimension. Adds `company_id`,
# which is null for an unknown ticker.
VersionRule = Callable[[DataFrame, DataFrame], DataFrame]


def get_current_versions(companies: DataFrame) -> DataFrame:
    """Return the latest version per ticker, even if delisted. A null `loaded_at` sorts first."""
    return last_per_key(companies, ["ticker"], VERSION_ORDER)


def build_validity_periods(companies: DataFrame) -> DataFrame:
    """Collapse consecutive unchanged versions into numbered SCD Type 2 periods per ticker.

    Each period takes the values of its first version. Reverting to earlier values starts a new one.
    """
    content = F.struct(
        *(name for name in companies.columns if name not in VERSION_ORDER)
    )
    version = F.struct(*VERSION_ORDER, content.alias("content"))
    is_period_start = ~content.eqNullSafe(F.col("previous.content"))

    window = SplitWindow("ticker", VERSION_ORDER)
    versions = window.max_before(window.split(companies), version, "previous")
    versions = versions.withColumn("n_starts", is_period_start.cast("int")).drop(
        "previous"
    )
    versions = window.sum_before(versions, F.col("n_starts"), "n_earlier_starts")
    period_no = (F.col("n_earlier_starts") + F.col("n_starts")).cast("int")
    periods = materialize(
        versions.groupBy("ticker", period_no.alias("period_no"))
        .agg(F.min(version).alias("first"), F.count("*").alias("n_versions"))
        .select(
            "first.content.*",
            "first.company_id",
            "first.loaded_at",
            "period_no",
            "n_versions",
        )
        .withColumnRenamed("loaded_at", "valid_from")
    )

    next_periods = periods.select(
        "ticker",
        (F.col("period_no") - 1).alias("period_no"),
        F.col("valid_from").alias("valid_to"),
        F.lit(False).alias("is_current"),
    )
    return periods.join(next_periods, ["ticker", "period_no"], "left").fillna(
        {"is_current": True}
    )


def highest_version(rows: DataFrame, companies: DataFrame) -> DataFrame:
    """Add the highest (most recently appended) `company_id` for each row's ticker."""
    versions = companies.groupBy("ticker").agg(F.max("company_id").alias("company_id"))
    return lookup_join(rows, versions, ["ticker"], spread_by="seq", how="left")


def current_version(rows: DataFrame, companies: DataFrame) -> DataFrame:
    """Add the `company_id` with the latest load time for each row's ticker."""
    versions = get_current_versions(companies).select("ticker", "company_id")
    return lookup_join(rows, versions, ["ticker"], spread_by="seq", how="left")


def highest_version_then(rows: DataFrame, companies: DataFrame) -> DataFrame:
    """Like `highest_version`, but as of the end of each row's batch date."""
    return _join_version_as_of_batch_date(rows, companies, ranked_by="company_id")


def current_version_then(rows: DataFrame, companies: DataFrame) -> DataFrame:
    """Like `current_version`, but as of the end of each row's batch date."""
    return _join_version_as_of_batch_date(rows, companies, ranked_by="loaded_at")


def _join_version_as_of_batch_date(
    rows: DataFrame, companies: DataFrame, ranked_by: str
) -> DataFrame:
    day_end = F.col("batch_date").cast("timestamp_ntz") + F.expr(
        "INTERVAL '86399.999999' SECOND"
    )
    versions = companies.select("ticker", "loaded_at", "company_id")
    return as_of_join(rows, versions, "ticker", day_end, "loaded_at", "seq", ranked_by)


def filter_known_tickers(
    rows: DataFrame, companies: DataFrame, spread_by: str = "seq"
) -> DataFrame:
    tickers = companies.select("ticker").distinct()
    return lookup_join(rows, tickers, ["ticker"], spread_by, how="left_semi")
