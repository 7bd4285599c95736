"""Film-market analytics on Spark: catalog, box-office revenue and awards."""

__version__ = "0.2.0"
