"""roastery: keyed event-feed analytics on Spark.

Drink and nutrition records arrive as keyed JSON feeds. The package decodes
them, routes and filters records, keeps running totals, aggregates over
tumbling, hopping and session windows with late-data rules, joins feeds
within a time interval and reports producer throughput. Every operator is a
plain ``DataFrame -> DataFrame`` function built from Spark SQL expressions,
so the same logic serves batch jobs and Structured Streaming.
"""

__version__ = "0.1.0"
