"""ciwatch: continuous-integration result analytics on Spark.

The package turns raw CI result tables (checkouts, builds, tests, incidents and
issues) into the answers a CI notification service needs, for every issue and
every watched branch in one distributed plan:

* which issues are new and where each one first appeared,
* which build variants and hardware platforms an issue breaks, since when, and
  what last passed,
* which test series on a branch regressed, were fixed or are unstable,
* what has already been reported, and the addressed reports themselves.

Every job is a function from DataFrames to DataFrames; `as_of` and the other
run parameters live in :class:`ciwatch.options.RunOptions`.
"""

from ciwatch.options import RunOptions

__all__ = ["RunOptions"]
