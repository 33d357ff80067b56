"""churnlens: subscriber-churn analytics on Spark.

The package turns a raw subscriber extract, its change feed and its CSV
exports into cleaned tables, exploration reports and churn models. Every
operator takes and returns Spark DataFrames so that the same code runs on a
laptop and on a cluster; the modules are grouped as

* ``sources``   - reading tables, CSV files and CSV export lines
* ``functions`` - column expressions shared by the operators
* ``operators`` - DataFrame-to-DataFrame building blocks
* ``plans``     - the jobs that wire operators to input tables
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
