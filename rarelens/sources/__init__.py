"""I/O for input tables, CSV files, saved models, stored results and scratch space."""
