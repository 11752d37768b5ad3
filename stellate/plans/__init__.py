"""The enrollment warehouse built from the operators: load, reports, checks."""
