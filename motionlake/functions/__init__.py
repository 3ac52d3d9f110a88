"""Column expressions for timestamps, labels, signals and strict JSON parsing."""
