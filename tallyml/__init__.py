"""tallyml: text statistics and tabular classification on Spark.

Every job is a function from DataFrames (or table folders) to DataFrames,
expressed with built-in Spark SQL functions and stock MLlib stages so that
Catalyst plans, prunes and partitions the work.

Subpackages:

* ``sources``   - reading tables, text lines and raw record files; writing tables.
* ``functions`` - column expressions shared by the jobs (line splitting, the
  tokeniser, n-grams, number patterns).
* ``operators`` - reusable DataFrame operators: text counts, record cleaning,
  feature encoding, models and evaluation metrics.
* ``plans``     - the named jobs, each taking ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming versions of the counting, preparation,
  scoring and evaluation jobs.
"""

__version__ = "0.1.0"
