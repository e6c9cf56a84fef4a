"""Named jobs over a folder of fleet tables.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame.  The
folder holds the captured topics (``raw_messages``, ``clean_messages``,
``alert_messages``), the archive (``lake_history``), the stored state versions
(``fleet_states``) and ``recorded_readings``, each as ``<name>.parquet``.
"""
