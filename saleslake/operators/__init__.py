"""DataFrame -> DataFrame transforms of the lake, built from Spark's own operators."""
