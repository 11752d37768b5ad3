"""Column expressions: calendar attributes, exact measures, text comparison."""
