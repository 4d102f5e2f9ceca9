"""meterlake: taxi trip analytics as Spark DataFrame jobs.

The library lands monthly trip files, cleans them with an ordered and auditable
rule list, models them as a star schema (trip fact plus calendar, weather, zone
and fleet dimensions), answers revenue, demand, regional and time-of-day
questions, and trains MLlib tree regressors for daily revenue and trip price.

Sub-packages:

- ``functions``: column expressions (calendar parts, exact rounding, money).
- ``sources``: raw inputs, landing, JSON payloads, zone files, table I/O.
- ``operators``: cleaning, quality checks, warehouse modelling, joins,
  geometry and sampling.
- ``plans``: aggregate views, reports, features, models and the runnable jobs.
- ``streaming``: Structured Streaming versions of landing, cleaning and the
  daily revenue roll-up.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
