"""DataFrame operators that Spark lacks, or whose built-in versions process a whole group in one task."""

from collections.abc import Callable

from pyspark.sql import DataFrame

# Writes an intermediate DataFrame to shared storage and reads it back; see `sources.scratch`.
Materializer = Callable[[DataFrame], DataFrame]
