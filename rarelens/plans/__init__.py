"""Jobs that chain operators from input tables to stored results."""
