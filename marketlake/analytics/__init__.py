"""Analyses of prices, volumes, sectors and news sentiment.

Each analysis transforms DataFrames from `domain.market_data`; `queries` runs it on a directory.
"""
