"""Built-in jobs, grouped by domain.

A job is a function of ``(spark, folder)`` that reads the tables described in
:mod:`calibrant.sources.tables` from ``folder`` and returns its result. A job's individual steps take
DataFrames or paths and can be used independently.

Levels and sizes mentioned in job descriptions are parameter defaults. A job with an ``output``
parameter writes its files there and resumes from them. Use :func:`calibrant.plans.reporting.reports`
to retrieve a job's reports from its result.
"""

SEED = 42
ALPHAS = (0.01, 0.05, 0.1, 0.25)
