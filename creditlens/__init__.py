"""creditlens: credit-risk analytics on Spark DataFrames.

The package profiles loan applications, cleans them, summarises the
one-to-many past-loan table into one feature row per applicant, makes
reproducible stratified splits, trains class-weighted gradient-boosted trees, and evaluates scores with exact ROC, AUC and confusion metrics.

Layout:

* ``functions`` -- column expressions (guarded division, text folding, bins).
* ``sources``   -- table loading, CSV line parsing, snapshot tables.
* ``operators`` -- table-level operators (profiling, summaries, evaluation,
  sampling, training) that take column names as arguments.
* ``plans``     -- the credit jobs, each a function of ``(spark, data_dir)``.
* ``streaming`` -- restartable Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
