"""Spark SQL expression builders that take and return SQL strings.

A SQL string reaches the JVM in one call, whereas a ``Column`` needs several calls per operator. On
these wide tables, that cuts the time to build a plan from seconds to milliseconds.
"""
