"""DataFrame-in, DataFrame-out operators of the warehouse.

Operators take DataFrames and plain parameters and return lazy DataFrames;
only the modules under sources and plans touch storage.
"""
