"""marquee: loading, checking and ranking a film catalogue with Spark.

The package is a set of plain functions over DataFrames:

* ``sources``   read tab-separated extracts, delivery files and landing folders;
* ``functions`` column expressions shared by the jobs (scores, date stamps, parsing);
* ``operators`` reusable relational building blocks (ranking, dated tables,
  settings, data-quality checks, sketches, graph walks, learning);
* ``plans``     the catalogue jobs composed from them (the film report, loads,
  reconciliation, delivery processing);
* ``streaming`` the same delivery processing as Structured Streaming queries.

Every function takes the session, paths and table names from its caller.
"""

__version__ = "0.1.0"
