"""A music-listening warehouse on Spark.

Modules:

- ``schemas``: declared feed and warehouse schemas and constraints;
- ``functions``: column expressions (times, calendar parts, labels);
- ``operators``: generic DataFrame operators (dedup, ranking, ids, heavy hitters);
- ``sources``: feed readers, the warehouse store, table declarations;
- ``plans``: star schema, leaderboards, reports, audits, builds, merges,
  recommendations and report bundles;
- ``streaming``: Structured Streaming versions of the builds;
- ``jobs``: one function per query, taking a session and a data folder.
"""

__version__ = "0.1.0"
