"""Operators: functions from DataFrames to a lazy DataFrame, built from Spark's
built-in expressions only (no Python UDFs in the hot path, no collects)."""
