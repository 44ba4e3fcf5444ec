"""Rule-based validation of the feeds.

A load reports only the first rejection reason for a row. These checks evaluate every rule
independently and add a `broken_rules` column listing all the rules that each record fails.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.domain import bars, listings, news
from marketlake.domain.feeds import (
    blanks_to_null,
    deduplicate_records,
    get_string_columns,
)
from marketlake.functions.numbers import sic_code
from marketlake.operators.dedupe import flag_duplicates
from marketlake.operators.joins import flag_matches
from marketlake.operators.rules import (
    Rules,
    any_exceeds_length,
    any_null,
    any_of,
    broken_rules,
)
from marketlake.schemas import (
    COMPANY_DELTA,
    LISTING_KEY,
    MAX_TEXT_LENGTH,
    PRICE_COLUMNS,
)


def check_companies(
    feed: DataFrame,
    exchanges: DataFrame,
    industries: DataFrame,
    sic_industries: DataFrame,
) -> DataFrame:
    """Validate required values, lengths, lookups and listing uniqueness within each snapshot."""
    limits = {name: MAX_TEXT_LENGTH for name in get_string_columns(feed)}
    limits |= COMPANY_DELTA.length_limits("ticker", "currency", "exchange_name")

    df = blanks_to_null(feed.withColumn("as_sent", F.struct(*feed.columns)))
    df = flag_duplicates(df, ["batch_date", *LISTING_KEY], "seq", "is_repeat")
    df = df.withColumn("sic_id", sic_code(F.col("sic")))
    df = flag_matches(df, exchanges, ["exchange_name"], "seq", "has_exchange")
    df = flag_matches(df, industries, listings.INDUSTRY_FIELDS, "seq", "has_industry")
    df = flag_matches(df, sic_industries, ["sic_id"], "seq", "has_sic")
    rules = {
        "incomplete": any_null(listings.LISTING_FIELDS),
        "too_long": any_exceeds_length(limits),
        "unknown_exchange": _is_present_but_unmatched(
            ["exchange_name"], "has_exchange"
        ),
        "unknown_industry": _is_present_but_unmatched(
            listings.INDUSTRY_FIELDS, "has_industry"
        ),
        "unknown_sic": _is_present_but_unmatched(["sic"], "has_sic"),
        "repeated_key": F.col("is_repeat"),
    }
    return df.select("as_sent.*", broken_rules(rules).alias("broken_rules"))


def check_bars(feed: DataFrame, companies: DataFrame) -> DataFrame:
    """Validate bars against the candle fact table's rules and flag invalid prices and counts."""
    df = bars.with_trade_date(deduplicate_records(feed))
    df = flag_duplicates(df, ["ticker", "trade_date"], "seq", "is_repeat")
    df = flag_matches(df, companies, ["ticker"], "seq", "is_known")
    high = F.col("high_price")
    low = F.col("low_price")
    outside_range = [
        ~F.col(price).between(low, high) for price in ("open_price", "close_price")
    ]
    rules = {
        "incomplete": any_null(bars.REQUIRED_COLUMNS),
        "unknown_ticker": _is_present_but_unmatched(["ticker"], "is_known"),
        "repeated_bar": F.col("is_repeat"),
        "bad_price": any_of(F.col(price) <= 0 for price in PRICE_COLUMNS),
        "bad_range": any_of([*outside_range, high < low]),
        "negative_count": (F.col("volume") < 0) | (F.col("n_trades") < 0),
    }
    return df.select(*feed.columns, broken_rules(rules).alias("broken_rules"))


def check_news(feed: DataFrame) -> DataFrame:
    """Validate news items and nested entries. Entry rules are reported once per invalid entry."""
    df = flag_duplicates(
        news.with_published_at(deduplicate_records(feed)), ["url"], "seq", "is_repeat"
    )
    failed_rules = F.concat(
        broken_rules({**news.item_rules(), "repeated_url": F.col("is_repeat")}),
        _repeat_per_invalid_entry("bad_topic", "topics", news.topic_entry_rules),
        _repeat_per_invalid_entry(
            "bad_mention", "ticker_sentiment", news.ticker_entry_rules
        ),
    )
    return df.select(*feed.columns, failed_rules.alias("broken_rules"))


def write_by_outcome(checked: DataFrame, output_dir: str) -> DataFrame:
    """Write records to a new directory, partitioned by `outcome`, and read them back.

    `outcome` is `sound` if the record passes every rule and `violating` otherwise.
    """
    outcome = F.when(F.size("broken_rules") == 0, "sound").otherwise("violating")
    labelled = checked.withColumn("outcome", outcome)
    labelled.write.partitionBy("outcome").parquet(output_dir)
    return checked.sparkSession.read.schema(labelled.schema).parquet(output_dir)


def count_violations(results: DataFrame) -> DataFrame:
    """Return the violation count, `n_faults`, for each `seq` and failed `rule_name`."""
    n_violations = F.size(
        F.filter("broken_rules", lambda name: name == F.col("rule_name"))
    )
    return (
        results.filter(F.col("outcome") == "violating")
        .withColumn("rule_name", F.explode(F.array_distinct("broken_rules")))
        .select("seq", "rule_name", n_violations.cast("bigint").alias("n_faults"))
    )


def _is_present_but_unmatched(columns: Sequence[str], match_flag: str) -> Column:
    return ~any_null(columns) & ~F.col(match_flag)


def _repeat_per_invalid_entry(
    rule_name: str, array_column: str, rules: Callable[[Column], Rules]
) -> Column:
    invalid_entries = F.filter(
        array_column, lambda entry: any_of(rules(entry).values())
    )
    return F.array_repeat(F.lit(rule_name), F.zeroifnull(F.array_size(invalid_entries)))
