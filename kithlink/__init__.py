"""Link-prediction data from attributed friendship networks, built on Spark DataFrames."""

__version__ = "0.1.0"
