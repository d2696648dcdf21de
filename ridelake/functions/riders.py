"""Rider classes: mapping raw rider labels to Member or Casual.

Labels match exactly (case and spaces count). A raw label that already is a
class name (``Member``, ``Casual``) is its own class. Anything else -- unknown
labels, odd spellings, NULL -- has no class, and reports carry the raw label
through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


MEMBER = "Member"
CASUAL = "Casual"
CLASS_NAMES = (MEMBER, CASUAL)


def class_lookup(rider_classes: DataFrame) -> DataFrame:
    """(label, label_class) lookup. The dimension is tiny; the planner
    broadcasts it on its measured size (autoBroadcastJoinThreshold), and
    would shuffle-join it instead if it ever grew past that bound."""
    return rider_classes.select(
        F.col("member_label").alias("_label"), F.col("rider_class").alias("_label_class"))


def with_rider_class(df: DataFrame, rider_classes: DataFrame,
                     label_col: str = "member_type",
                     class_col: str = "rider_class") -> DataFrame:
    """Add ``class_col``: the label's class, the label itself if it is a class
    name, else NULL. Joins the (broadcast) lookup by exact label."""
    lookup = class_lookup(rider_classes)
    joined = df.join(lookup, F.col(label_col) == F.col("_label"), "left")
    cls = F.coalesce(
        F.col("_label_class"),
        F.when(F.col(label_col).isin(*CLASS_NAMES), F.col(label_col)),
    )
    return joined.withColumn(class_col, cls).drop("_label", "_label_class")


def member_or_label(rider_class: Column, label: Column) -> Column:
    """The reported ``member`` value: the class when known, else the raw label."""
    return F.coalesce(rider_class, label)


def rides_of_class(member: Column, rides: Column, cls: str) -> Column:
    """``rides`` where ``member`` is exactly ``cls``, else 0 (for conditional sums)."""
    return F.when(member == F.lit(cls), rides).otherwise(F.lit(0))
