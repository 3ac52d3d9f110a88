"""Generic DataFrame-to-DataFrame operators, parameterized by keys and columns."""
