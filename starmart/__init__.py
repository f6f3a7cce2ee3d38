"""starmart: an online-retail star-schema warehouse built on Spark DataFrames.

The package lands raw purchase, sales-report and review extracts as typed
staging tables, models them as five dimensions and three facts with
repeatable surrogate keys, cleans dates and missing values, and answers the
dashboard, reporting, data-quality, streaming and modelling questions asked
of that warehouse.  Every job is a DataFrame plan that Spark distributes;
nothing is collected to the driver beyond fixed-size results.

Layout:

* ``model``       table schemas and the dimension/fact specifications
* ``sources``     staging loaders and the two-layer warehouse store
* ``functions``   column expressions: date parsing, filling, exact means
* ``operators``   reusable DataFrame operators: dense keys, star joins,
                  profiles, sketches, connected components, models
* ``plans``       the jobs themselves, each taking ``(spark, source_dir)``
* ``streaming``   Structured Streaming versions of the incremental jobs
"""

__all__ = ["model", "session"]
