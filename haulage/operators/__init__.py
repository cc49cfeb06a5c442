"""Operators over DataFrames: schema alignment, numbering, hierarchies, rejects."""
