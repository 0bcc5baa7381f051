"""domus: a Spark-native warehouse for property listings.

Raw CSV rows land in an append-only bronze table; cleaning, deduplication and
imputation build a typed silver table; silver is reshaped into a star schema
with surrogate keys; integrity checks gate each layer; profiling and report
queries answer market questions. Every step is a DataFrame transformation made
of Spark built-ins, so Catalyst plans it and the work scales with the cluster.
"""

__version__ = "0.1.0"
