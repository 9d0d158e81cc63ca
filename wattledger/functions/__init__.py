"""Scalar expression helpers shared by the operators.

Each helper takes and returns Spark SQL expression strings. Strings and ``Column`` trees produce the same plan, but
strings need one Python-to-JVM call per expression instead of one per operator, which saves seconds on a
model with hundreds of expressions. Use them with ``selectExpr``, ``where`` or ``sql.with_columns``.
"""
