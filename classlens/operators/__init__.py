"""DataFrame-to-DataFrame steps built from Spark's own operators."""
