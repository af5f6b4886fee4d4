"""orderlens: retail order analytics on Spark.

The package turns a raw feed of shop order lines into cleaned sales, a star
schema, standing reports, gap-free daily demand series with leakage-free
features, demand forecasts and stock recommendations. Every operator is a
function from DataFrame to DataFrame built on Spark SQL, so Catalyst plans the
work and the same code runs on a laptop or a cluster.

Sub-packages:

* ``sources``   - readers and writers (feed, stock snapshot, predictions, CSV, JDBC)
* ``functions`` - Column builders shared by the operators (parsing, rounding, labels)
* ``operators`` - the analytic operators, DataFrame in and DataFrame out
* ``plans``     - jobs that read tables from a folder and compose operators
* ``streaming`` - incremental versions of cleaning, quality counts and the star
"""

__version__ = "0.1.0"
