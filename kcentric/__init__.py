"""kcentric: product popularity and k-center clustering with outliers on Spark.

Two families of batch work, written as DataFrame jobs:

* product popularity -- which products are bought by the most distinct
  customers, for one country or all of them, with exact, approximate,
  incremental and streaming variants;
* k-center clustering with ``z`` outliers -- distances to center sets,
  farthest-first coresets per shard, the greedy weighted cover with a
  doubling radius, the two-round (coreset, then cover) method and the
  objective that scores a solution.

Sub-packages:

``functions``  column expressions (distances, text validation)
``sources``    table loaders, text readers, feed validation and ingestion
``operators``  the operators, each a function from DataFrames to DataFrames
``plans``      whole jobs over a folder of tables, one function per job
``streaming``  Structured Streaming versions of the popularity and feed jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
