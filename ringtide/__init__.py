"""ringtide: trending Top-N over chat streams and consistent-hash sharding, on Spark.

Two families of jobs share this package:

* Trending: decode a chat topic's JSON messages, count answers (or questions) in
  sliding event-time windows, rank the top N per window and publish the rankings
  as rows, leaderboard text or database rows; batch and Structured Streaming forms.
* Sharding: place a table's rows on the nodes of a consistent-hash ring with
  virtual nodes, report per-node load, replay ring membership changes and list
  the rows each change moves.

Every job is a DataFrame transformation; see ``ringtide.plans`` for the named jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
