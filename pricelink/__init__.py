"""pricelink: links between product selling prices and futures prices, on Spark.

The library turns invoice lines into monthly realized prices, puts those prices and a
futures settlement feed on one calendar, measures how every product relates to every
futures contract (correlation, lead/lag, Granger causality, cointegration) and keeps one
online forecasting model per product up to date, in batch or as a stream.

Every public function maps DataFrames to DataFrames; the heavy lifting is Spark SQL
(joins, aggregates, windows) and only the sequential model updates and the per-pair
regression tests run as grouped pandas functions.
"""

__version__ = "0.1.0"
