"""adlens: ad-exchange log analytics and audience profiling on Apache Spark.

The package turns raw mobile-advertising logs into typed tables, funnel
reports, per-device tag profiles, point-of-interest statistics and a
versioned profile store. Every operator is a function from DataFrames to a
DataFrame built from Spark's own expressions, so the same code runs on a
laptop session and on a cluster.

Layout:
    functions/  column expressions shared by operators (ids, tags, funnel flags)
    sources/    readers and writers (raw log, catalogs, JSON responses, sinks, store)
    operators/  DataFrame -> DataFrame transformations (reports, profiles, graphs)
    plans/      end-to-end jobs that take (spark, data_dir) and read the tables
    streaming/  Structured Streaming versions of the incremental jobs
    session.py  the session settings the jobs are designed for on a cluster
    __main__.py command line: ``python -m adlens <job> --data DIR --out PATH``
"""

__version__ = "0.1.0"
