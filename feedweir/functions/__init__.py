"""Scalar SQL expression builders for individual fields.

Every function takes and returns Spark SQL expression strings, so the result can be used in
``selectExpr``, ``where`` or ``spark.sql`` and always runs inside the JVM. None of them depends on
the session time zone or raises on malformed input.
"""
