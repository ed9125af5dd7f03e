"""Football data lake on Spark.

Turns landed REST responses (JSON bodies kept as text) into formatted tables of
competitions, seasons, matches and teams, computes per-competition summaries and
analytics over them, lands and publishes results, and decodes the live match
event feed with Structured Streaming.

Layout:

* ``functions``  column-level helpers: JSON decoding, declared schemas, dates and paths
* ``sources``    readers: response tables, landed JSON folders, snapshots, remote fetch
* ``sinks``      writers: raw landing, snapshot tables, replicated writes, search index
* ``operators``  DataFrame -> DataFrame transformations
* ``streaming``  live feed decoding and stateful streaming queries
* ``plans``      jobs that chain the above, one callable per query
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
