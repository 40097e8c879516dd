"""Business-register analytics on Spark.

The package joins establishments to their legal units and to commune coordinates,
counts them by legal category, activity and area, decodes code dictionaries and
produces ranked, labelled and map-ready tables.  Everything is a lazy DataFrame
transformation that takes column names as parameters; the caller owns the
SparkSession.

Layout:

* ``sources``   -- reading and writing tables (CSV, JSON dictionaries, extracts,
                   keyed part folders, snapshot refresh).
* ``functions`` -- column expressions (department code, lenient number parsing,
                   code normalisation, clamped linear scale).
* ``operators`` -- generic relational building blocks (projections, filters,
                   joins, counts, quantiles, per-group ranking, label decoding).
* ``plans``     -- the register workflows composed from the operators.
* ``streaming`` -- the same workflows fed by Structured Streaming.
* ``queries``   -- one function per named query, ``f(spark, tables_dir)``.

``python -m regiscope`` runs the scheduled jobs (refresh, merge, counts) from
the command line.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "queries"]
