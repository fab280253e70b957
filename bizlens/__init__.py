"""bizlens: customer and revenue analytics as Spark DataFrame jobs.

The package is organised as:

* ``sources``   -- table readers with schema checks and writers for result tables;
* ``functions`` -- column helpers shared by many jobs (rounding, weeks, ranks, sessions);
* ``operators`` -- the analyses, each a function from DataFrames to a DataFrame;
* ``plans``     -- runnable jobs that read a data folder and call the operators with
                   the business defaults (freeze dates, families, thresholds);
* ``streaming`` -- Structured Streaming versions of the ingest and load jobs.
"""

__version__ = "0.1.0"
