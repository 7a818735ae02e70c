"""Scalar helper functions, written as Spark SQL expressions so that they run in the JVM."""

from reelhouse.functions.columns import named

__all__ = ["named"]
