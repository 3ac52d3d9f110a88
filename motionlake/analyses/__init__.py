"""Batch analyses of readings, landing files and messages. Each takes and returns DataFrames."""
