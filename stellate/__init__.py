"""stellate: dimensional modelling on Spark.

Typed staging of extract files, Type 1 and Type 2 slowly changing dimensions,
stable surrogate keys, a generated calendar, a rerunnable fact load, data
checks in place of database constraints, and star-schema reports. Every
operator is a function from DataFrames to a DataFrame; the course-enrollment
warehouse in :mod:`stellate.plans` is one configuration of them.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
