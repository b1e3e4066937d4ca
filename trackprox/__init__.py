"""trackprox: trajectory and proximity analytics on vessel position reports, built on Spark.

The package is a set of lazy ``DataFrame -> DataFrame`` operators:

* ``sources``   read raw position feeds (Parquet or daily CSV files) and static vessel reports;
* ``functions`` column expressions: great-circle distance, lenient casts, time parsing, names;
* ``operators`` filters, per-vessel sequence logic, the space-time proximity join, encounter
  summaries, data-quality reports, static-report joins, sketches and models;
* ``plans``     end-to-end jobs such as the closest-encounter search and its report;
* ``streaming`` Structured Streaming versions of the cleaning and alerting jobs.

Nothing here collects a table to the Spark driver; every operator runs as Spark jobs.
"""

from trackprox.params import BoundedGrid, CleaningRules, PairRules, StudyArea

__all__ = ["BoundedGrid", "CleaningRules", "PairRules", "StudyArea"]
