"""revlens: Spark-native analytics for business-review data.

The package turns four raw tables of a review site (businesses, check-ins,
reviews and members) into ranked reports, city roll-ups, distribution and
regression tables, a text sentiment classifier and a rating recommender.

Layout:

* ``revlens.sources``   - reading the raw tables with declared schemas, CSV reports, model folders
* ``revlens.functions`` - column expressions shared by many operators (times, lists, words)
* ``revlens.operators`` - DataFrame-in, DataFrame-out operators
* ``revlens.plans``     - runnable queries and jobs that read a table folder
* ``revlens.streaming`` - Structured Streaming versions of the incremental reports

Operators never create a session and never write files; only ``revlens.sources``
and the jobs in ``revlens.plans`` write.
"""

__version__ = "0.1.0"
