"""Rolling statistics over daily regional counts, on Spark.

Reads long-format case reports (stored tables, raw CSV files or arriving
files), sums them into daily totals per municipality, and computes the
latest value with the truncated mean and population standard deviation over
sliding or tumbling event-time windows, in batch or with Structured
Streaming; writes CSV exports and builds chart-ready trend tables.
"""

__version__ = "0.1.0"
