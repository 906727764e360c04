"""Latest row per business key from recurring CSV deliveries, on Apache Spark.

Subpackages: ``functions`` (column expressions), ``operators`` (DataFrame
operators), ``sources`` (readers, writers and the layer store), ``plans`` (named
jobs and the pipeline) and ``streaming`` (file streams).
"""

__version__ = "0.1.0"
