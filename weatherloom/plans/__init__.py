"""Predefined queries. Each takes a SparkSession and a directory, and returns a DataFrame.

Reports accept a directory of input tables or a warehouse. Queries in ``landing``, ``loading`` and
``streams`` run an actual job against a new warehouse in the cluster's shared directory, and return
the data it wrote. The input directory is never modified.
"""
