"""Operators: functions from DataFrames to DataFrames over whole catalog tables."""
