"""Rating analytics and recommendation on Spark: ingest, validate, explore, split, train, evaluate and recommend."""

__version__ = "0.1.0"
