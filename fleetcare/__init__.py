"""fleetcare: predictive-maintenance analytics for solar panels, batteries and generators on Spark.

The package reads sensor readings, alerts, work orders, prediction and model logs as
DataFrames (or streams), cleans them, builds features, trains and applies tree-ensemble
health models, and answers the reporting questions a maintenance team asks - for every
component of the fleet at once.

Layout:
    sources/    declared schemas, table readers and the sinks (append logs, CSV, summary tables)
    functions/  column expressions: type canonicalisation, health formulas, rule ladders
    operators/  DataFrame -> DataFrame building blocks (dedupe, latest, windows, fills, as-of join)
    plans/      the named jobs, each a function of (spark, folder) returning a DataFrame
    streaming/  Structured Streaming versions of the live scoring and roll-up jobs
"""

__version__ = "0.1.0"
