"""Scalar SQL expression builders.

Each takes and returns Spark SQL expression strings for use in ``selectExpr``, ``where``, ``F.expr``
or ``spark.sql``. They use only built-in functions, so they run in generated JVM code.
"""
