"""forecourt: service-station operations analytics on Apache Spark.

The package turns the raw exports of a network of service stations
(accounts, catalogue, recurring tasks, recorded losses and the raw intake
feeds) into the datasets the stations work with: enriched listings, KPI
aggregates, period reports, validated intake with quarantines, keyed change
application, data-quality checks and streaming versions of the intake feeds.

Layout:

* ``forecourt.sources``   typed table loading and the CSV export sink
* ``forecourt.functions`` column expressions (dates, due times, numbers, labels)
* ``forecourt.operators`` generic DataFrame operators (folds, sequences,
  quality rules, ordered change application)
* ``forecourt.plans``     the station queries, one module per business area
* ``forecourt.streaming`` Structured Streaming jobs over the intake feeds
"""

__version__ = "0.1.0"
