"""An equity-market warehouse on Spark: master data, daily candles and news sentiment."""

__version__ = "0.1.0"
