"""Reusable DataFrame operators that handle heavily skewed keys.

Columns and expressions are passed as Spark SQL strings. A sort expression may end in `` DESC``.
"""
