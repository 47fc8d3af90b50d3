"""pricevault: a Spark-native warehouse for daily stock quotes.

Stored price-history pages become typed quotes; daily bronze CSV deliveries
become a versioned silver history; gold holds the current quote of every
symbol and trading day.  Every job is a DataFrame plan: built-in expressions,
aggregates, joins and windows, with Structured Streaming for incremental loads.
"""

__version__ = "0.1.0"
