"""tickgrid: market time series and sparse linear algebra as Spark DataFrame jobs.

Trades become open/high/low/close candles at one or many widths, close series of
symbol pairs are aligned and correlated, and sparse or dense matrices are
multiplied, with readers and writers for the matching text and Parquet layouts.
Every operator is a function from DataFrames to a DataFrame; the caller owns the
SparkSession.
"""

__version__ = "0.1.0"
