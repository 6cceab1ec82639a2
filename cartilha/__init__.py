"""Child-literacy indicators on Spark, from landing files and queue messages to audited tables."""
