"""clickloom: clickstream, advertising, app-log and course-sales analytics on Spark.

The library is a set of DataFrame transforms (``operators``, ``functions``),
table readers and writers (``sources``), batch jobs (``plans``) and Structured
Streaming jobs (``streaming``).  Every job takes a ``SparkSession`` and the
folder holding the input tables, so it can run unchanged on a laptop or on a
cluster where that folder lives in shared storage.
"""

__version__ = "0.1.0"
