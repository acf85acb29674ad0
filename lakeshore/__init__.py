"""Trip and software-activity analytics as composable Spark DataFrame jobs.

Subpackages:

* ``sources``   -- readers, writers, table layouts, loads and backfills
* ``functions`` -- column expressions (keys, labels, timestamps, text, JSON)
* ``operators`` -- relational building blocks (deduplication, unions,
  dimension joins, top-k, data-quality checks)
* ``plans``     -- the trip and event models and reports
* ``streaming`` -- incremental versions of the event jobs
"""

__all__ = ["session", "schemas"]
