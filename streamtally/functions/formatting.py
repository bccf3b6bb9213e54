"""Text renderings of results, with numbers written as the JVM writes doubles.

Casting a double to string in Spark gives the JVM form (``1.5``, ``12669.0``, ``1.0E7``,
``1.0E-4``, ``NaN``), which is what the printed lines use.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_text(x: Column) -> Column:
    """A double written the JVM way."""
    return x.cast("double").cast("string")


def vector_text(values: Column) -> Column:
    """``[v1,v2,...]``: an array of doubles written like a dense vector."""
    return F.concat(F.lit("["), F.array_join(F.transform(values, double_text), ","), F.lit("]"))


def prediction_line(features: Column, prediction: Column) -> Column:
    """``[x]--label``, the printed form of a classified point."""
    return F.concat(vector_text(features), F.lit("--"), double_text(prediction))


def cluster_line(features: Column, cluster: Column) -> Column:
    """``The data [..] belongs to cluster k``, the printed form of an assigned row."""
    return F.concat(
        F.lit("The data "), vector_text(features), F.lit(" belongs to cluster "), cluster.cast("string")
    )


def dropped_line(total: Column) -> Column:
    """``Dropped N word(s) totally``, the status line of the blocklist job."""
    return F.concat(F.lit("Dropped "), total.cast("string"), F.lit(" word(s) totally"))
