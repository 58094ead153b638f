"""Event-attendance analytics on Spark.

The library turns user-interest activity (tag ids seen per city and date) into
clean keywords, finds the venues that match each keyword near the city, sums the
attendance of those venues' events (from venue tables or from landed responses of
a remote place/event service) and produces ranked per-row keyword reports, daily
series and data-quality reports.

Layout:

* ``turnout.functions``  -- Column -> Column expressions (keyword rules, geometry,
  time parsing, JSON status, placeholder values).
* ``turnout.sources``    -- readers and writers for the landed tables and files.
* ``turnout.operators``  -- DataFrame -> DataFrame building blocks.
* ``turnout.plans``      -- whole jobs and the named queries over a table folder.
* ``turnout.streaming``  -- Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
