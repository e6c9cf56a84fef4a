"""fleetlens: fleet-telemetry analytics on Spark DataFrames.

The library turns rover telemetry (raw, clean and alert message topics, a
date-partitioned archive, stored per-rover state versions and recorded
readings) into clean records, alerts, latest-state tables and dashboard
reports, in batch and with Structured Streaming.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions so that
Catalyst can prune, push down and codegen it.
"""

__version__ = "0.1.0"
