"""candela: market-bar analytics on Spark.

Daily and one-minute OHLCV bars arrive as JSON messages and JSON array files.
candela decodes them, lands them in a day-partitioned raw zone, compacts days
on command, computes technical indicators (returns, Bollinger bands, RSI,
moving averages, trend, momentum) for many tickers in parallel, and publishes
summaries, indicator tables and keyed documents for a search index.

Everything is expressed with the DataFrame and Structured Streaming APIs so
that Catalyst plans the work; the only Python that runs on executors is the
HTML block extractor and the per-ticker file writer.
"""

__version__ = "0.1.0"
