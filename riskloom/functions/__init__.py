"""Scalar functions that take and return Spark SQL expression strings.

The tables have about a hundred columns and most functions apply to dozens of them. A SQL string needs
one JVM call per expression, whereas ``Column`` objects need several per operator, so strings let wide
plans build in milliseconds. Wrap a result in ``pyspark.sql.functions.expr`` to get a ``Column``.
"""
