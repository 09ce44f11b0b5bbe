"""tessera: corpus statistics, graph search and set-similarity joins as Spark DataFrame jobs.

Every operator is a function from DataFrames to a DataFrame built from Spark's built-in
expressions, so Catalyst plans it, whole-stage codegen compiles it and the work spreads over
a cluster. The subpackages are:

* ``functions`` -- column expressions: tokenizers, strict number parsing.
* ``sources``   -- landing tables, text-file readers and writers, inputs derived from shared tables.
* ``operators`` -- text statistics, graph operators, shortest paths, similarity joins, sketches.
* ``plans``     -- whole jobs (read, compute, write) and table-level entry points.
* ``streaming`` -- Structured Streaming versions that keep results current as lines land.
"""

__version__ = "0.1.0"
