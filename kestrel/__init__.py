"""kestrel: DataFrame operators and analytics jobs on Apache Spark.

The package is organised by what the code does:

* ``sources``   -- readers for Parquet tables, delimited text, JSON, text lines and JDBC.
* ``functions`` -- Column-level helpers (predicates, strings, JSON, dates, labels).
* ``operators`` -- DataFrame-to-DataFrame building blocks (cleaning, joins, reshaping,
  profiling, windows, time series, item similarity).
* ``ml``        -- feature hashing, splits, model fitting, calibration and metrics.
* ``plans``     -- named analytics jobs over the installs, mail, points, prices, positions,
  activity, credit, recalls, games, reviews and advertising tables.
* ``streaming`` -- Structured Streaming jobs over install events.

Every operator keeps the work inside Spark: nothing is collected to the driver, and
ratios use ``try_divide`` so that ANSI mode never raises on an empty denominator.
"""

__version__ = "0.1.0"
