"""playlens: interaction analytics and implicit-feedback recommendation on Spark.

The library reads raw text lines of play-count logs, artist alias files, an artist
catalog and numeric matrix files, validates and types them, resolves artist
aliases, computes play statistics and sketches, fits an implicit-feedback ALS
model and serves top-k recommendations.  Every function takes and returns Spark
DataFrames; nothing is collected except one-row scalars.

Subpackages:

* ``functions`` - column expressions (field validation, tokenising, formatting,
  vector scoring) that keep work inside Spark's JVM code generation.
* ``sources``   - line tables and text folders to typed rows plus quarantine rows.
* ``operators`` - aliases, statistics, sketches, matrix sums, factor models.
* ``plans``     - whole jobs over a folder of tables, including incremental loads,
  table upserts and reports.
* ``streaming`` - Structured Streaming versions of the ingest and statistics jobs.
"""

__version__ = "0.1.0"
