"""Reusable analytic operators: DataFrame in, DataFrame out, all lazy."""
