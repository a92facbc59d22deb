"""Text rendering of numbers."""

from __future__ import annotations

from pyspark.sql import Column


def jvm_double_text(x: Column) -> Column:
    """A double written the way the JVM prints it: ``48478.0``, ``1.0E7``, ``5.0E-4``.

    Spark's string cast of a double uses the JVM's own formatting, which always
    keeps a fraction and switches to ``E`` notation from 10^7 up and below 10^-3.
    """
    return x.cast("double").cast("string")
