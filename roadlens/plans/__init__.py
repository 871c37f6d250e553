"""Pipelines and analytic queries. Every function is lazy: it takes and returns
DataFrames, and writing is a separate step."""
