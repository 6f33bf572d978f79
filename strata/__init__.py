"""strata: a Spark-native catalog of datasets that change over time.

Sources are polled, every payload is fingerprinted, a new version is kept only
when the content changes, analyses (flows) that read changed datasets are found
and run, and the lineage between input and output versions is recorded and
searchable.  Every operator is a function from DataFrames to DataFrames, so a
whole table or stream is processed at once on the cluster.
"""

__all__ = ["session", "schemas"]
