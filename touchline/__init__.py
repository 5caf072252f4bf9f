"""touchline: Spark-native analytics for the event log of a home-versus-away football game.

The library turns a raw event log (registrations, session pings, match events) into three
daily tables -- ``registration_data``, ``session_data`` and ``match_data`` -- and answers
user and game statistics from them as set-based DataFrame reports.

Layout:

* ``touchline.schemas``    -- envelope, lookup and output schemas, event constants
* ``touchline.functions``  -- column expressions (time, validation, scoring, ratios, arguments)
* ``touchline.sources``    -- readers and writers (Parquet tables, JSON Lines, JDBC, JSON export)
* ``touchline.operators``  -- DataFrame -> DataFrame transforms (cleaning, sessions, matches, reports)
* ``touchline.plans``      -- end-to-end jobs and the named queries taking ``(spark, data_dir)``
* ``touchline.streaming``  -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
