"""clickflow: clickstream analytics on web-server access logs, as Spark jobs.

Daily CSV exports are loaded incrementally (batch or Structured Streaming), each request is
labelled with its session, sales channel and booking step, requests are rolled up into a
partitioned session table, and reports on funnels, traffic, channels, duration and geography
are built from it as DataFrames.
"""

__version__ = "0.1.0"
