"""quizlake: quiz and assessment analytics on Apache Spark.

The package turns the data work of a small multiple-choice quiz service into Spark jobs:

* ``sources``   - reading the warehouse, staging store, request log and change feed tables,
                  and parsing request bodies;
* ``functions`` - column expressions shared by every job (exact ratios, strict time and
                  integer parsing, staging keys, correctness);
* ``operators`` - set-at-a-time table operators: keyed lookups and mutations of the staging
                  store, loading staging into the warehouse, the quiz reports and analyses;
* ``plans``     - end-to-end jobs that chain operators and write versioned tables;
* ``streaming`` - Structured Streaming versions of the loader, the change capture and the
                  running reports.

Every function takes and returns DataFrames; I/O happens only in ``sources`` and in the
writers of ``plans`` / ``streaming``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
