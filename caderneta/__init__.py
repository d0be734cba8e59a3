"""Regional cost-of-living and consumer credit-risk analytics on Apache Spark."""

__version__ = "0.2.0"
