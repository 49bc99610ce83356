"""eventlens: Spark jobs over a campus event calendar's catalog, click log and recommendation runs.

Layout:

- ``schemas``, ``session``: declared table schemas; session and storage settings.
- ``sources``: reading the raw tables with their schemas; versions of the current tables; writing appends, CSV and JSON.
- ``functions``: column expressions (text, times) and the small per-row helpers that run inside
  Spark tasks (page parsing, multi-term substring search).
- ``operators``: DataFrame -> DataFrame operators, one module per area, with reference SQL in ``operators/sql``.
- ``streaming``: Structured Streaming jobs over the logs.
- ``plans``: the scheduled jobs, ``job(spark, tables_dir, settings)``, and their run settings.
"""
