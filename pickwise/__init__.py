"""pickwise: counter-pick analytics for five-against-five team games, on Spark.

Raw match, league, player and request documents go in; line-up keys, head-to-head
champion statistics, matchup counts, ranked counter suggestions and crawl plans come
out. Every operator is a function from DataFrames to DataFrames built from Spark's own
expressions, so Catalyst prunes columns, pushes filters and plans the shuffles.

Subpackages:
    functions  column expressions (line-up keys, id checks, file keys, versions)
    sources    readers and writers for the raw documents and the produced files
    operators  table-level transformations (games, counters, teams, requests, crawl)
    plans      whole jobs over a folder of tables, and stores that jobs update in place
    streaming  Structured Streaming versions of the match and request jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
