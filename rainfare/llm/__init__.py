"""Operators that prepare training text at scale: de-duplication, filters, search, packing.

Each operator module takes DataFrames and returns DataFrames; ``queries`` applies
them to the tables of a folder. Work tables go to the session's shared
``spark.checkpoint.dir``, so a lost executor never takes results with it.
"""
