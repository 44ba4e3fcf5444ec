"""Standard reports on listings, trading and news coverage.

Reports take DataFrames from `domain.market_data`; `queries` runs each against a data directory.
"""
