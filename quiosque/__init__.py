"""quiosque: a PySpark library for a layered food-truck sales and loyalty warehouse.

Everything here is a function from Spark DataFrames (or a data folder) to Spark
DataFrames.  The subpackages are:

* ``sources``   -- declared raw schemas, typed reads of the raw zone, staged-file loads
* ``functions`` -- column expressions (first-name rules, age, truck labels, patterns)
* ``operators`` -- reusable DataFrame operators (joins, sampling, row changes,
  row history, privacy policies, classification, quality metrics, JSON documents)
* ``plans``     -- the warehouse's queries and batch jobs built from the operators
* ``streaming`` -- incremental jobs on Structured Streaming (change merges,
  derived-table refreshes, quality monitoring, the medallion pipeline)
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
