"""Relational building blocks shared by the jobs: first row per key, size-
checked dimension joins, exact percentiles, running maxima in broker order,
session windows that tolerate hot keys, and data checks."""
