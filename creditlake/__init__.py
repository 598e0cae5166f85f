"""creditlake: credit-risk analytics for a consumer-loan book on Apache Spark.

The package loads raw application files, profiles and validates them, builds the
customer, loan and default tables with seeded enrichment, publishes them, and runs
portfolio reports and window analytics that stay distributed on large tables.

Layout:

* ``functions``  column expressions (money rounding, seeded draws, calendar months,
  CSV field rules, derived loan terms)
* ``operators``  reusable distributed building blocks (global windows, ranks,
  numbering, data-quality checks, sketches, latest-record reduction)
* ``sources``    table access, the raw application-file loader, published tables
  and clustered layouts
* ``plans``      the jobs themselves, from DataFrames to DataFrames
* ``streaming``  incremental versions of the load, the profile and the default upsert
"""

__version__ = "0.1.0"
