"""journeys: clickstream sessions and backend orders on Spark.

Subpackages:

* ``sources``: reading the inputs with declared schemas, and writing results;
* ``functions``: column expressions (session key, parsing, distance, dates, JSON);
* ``operators``: DataFrame-to-DataFrame steps (flattening, unnesting, pivot,
  funnel, rollup, order matching, outcomes);
* ``plans``: the jobs, each ``(spark, folder) -> DataFrame``;
* ``streaming``: incremental and streaming jobs with restartable state.
"""

__version__ = "0.1.0"
