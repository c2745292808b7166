"""Patient cost modelling on Spark: load, prepare, train, register, score and monitor."""

__version__ = "0.1.0"
