"""fleetlake: taxi-trip ETL and reporting on Apache Spark.

The package turns two differently shaped taxi trip feeds (yellow and green)
into one conformed trip table, cleans it into a trip fact and a possible-fraud
outlier report, loads a small star schema, and answers the reporting,
profiling and collision-pricing questions asked of that data.

Layout:

* ``functions``  - column expressions (durations, clock fields, labels).
* ``sources``    - readers, loaders, sinks and catalog tables.
* ``operators``  - DataFrame-to-DataFrame building blocks and reports.
* ``plans``      - whole jobs that read tables and write layers.
* ``streaming``  - Structured Streaming versions of the incremental jobs.

Every operator is built from Spark's own DataFrame functions so that the
same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
