"""Split registrations into segments that differ most in attendance.

A classification tree on several whole-number features, grown level by level: each level counts the labels per
segment, feature and value in one aggregation, and running sums over the values give every possible split.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.operators.drivers import booking_traits
from turnout.session import materialize

FEATURES = ("lead_days", "group_size", "weekday")


@dataclass
class Segment:
    """Inclusive bounds per feature (None is open); ``path`` has a 0 for each low side taken and a 1 for each high one."""

    path: str = ""
    bounds: dict[str, tuple[int | None, int | None]] = field(default_factory=dict)

    def holds(self) -> Column:
        out = F.lit(True)
        for name, (low, high) in self.bounds.items():
            out = out if low is None else out & (F.col(name) >= low)
            out = out if high is None else out & (F.col(name) <= high)
        return out

    def split(self, name: str, at: int) -> list[Segment]:
        low, high = self.bounds.get(name, (None, None))
        return [Segment(self.path + "0", {**self.bounds, name: (low, at)}), Segment(self.path + "1", {**self.bounds, name: (at + 1, high)})]


def labelled(cells: DataFrame, segments: list[Segment]) -> DataFrame:
    """Each row with the number of its segment; rows of none are dropped."""
    number = F.coalesce(*[F.when(s.holds(), i) for i, s in enumerate(segments)])
    return cells.withColumn("segment", number).filter("segment is not null")


def _impurity(yes: Column, rows: Column) -> Column:
    return 2 * yes * (rows - yes) / rows


def best_splits(cells: DataFrame, segments: list[Segment], features: tuple[str, ...], least_rows: int, gain: float) -> dict[int, tuple[str, int]]:
    """Per segment the feature and value with the least summed impurity; none if it doesn't fall by over ``gain`` of the segment's own.

    Sums closer than that tie, and the earlier feature, then the lower value, wins.
    """
    each = F.explode(F.array(*[F.struct(F.lit(i).alias("f"), F.col(name).cast("long").alias("v")) for i, name in enumerate(features)]))
    counts = (labelled(cells, segments).select("segment", each.alias("c"), "yes", "no").groupBy("segment", "c.f", "c.v")
              .agg(F.sum("yes").alias("yes"), F.sum(F.col("yes") + F.col("no")).alias("rows")))
    whole = Window.partitionBy("segment", "f")
    low = whole.orderBy("v")
    sides = counts.select("segment", "f", "v", F.sum("yes").over(low).alias("low_yes"), F.sum("rows").over(low).alias("low_rows"),
                          F.sum("yes").over(whole).alias("yes"), F.sum("rows").over(whole).alias("rows"))
    high_yes, high_rows, own = F.col("yes") - F.col("low_yes"), F.col("rows") - F.col("low_rows"), _impurity(F.col("yes"), F.col("rows"))
    scored = (sides.filter((F.col("low_rows") >= least_rows) & (high_rows >= least_rows))
              .withColumn("slack", gain * own).withColumn("sum", _impurity(F.col("low_yes"), F.col("low_rows")) + _impurity(high_yes, high_rows))
              .filter(own - F.col("sum") > F.col("slack")))
    near = scored.withColumn("least", F.min("sum").over(Window.partitionBy("segment"))).filter(F.col("sum") - F.col("least") <= F.col("slack"))
    found = near.groupBy("segment").agg(F.min(F.struct("f", "v")).alias("m")).collect()
    return {r["segment"]: (features[r["m"]["f"]], r["m"]["v"]) for r in found}


def grow(cells: DataFrame, features: tuple[str, ...], depth: int = 5, least_rows: int = 20, gain: float = 1e-9) -> list[Segment]:
    """Final segments of rows with whole-number ``features`` and label counts ``yes`` and ``no``, low sides first."""
    final, growing = [], [Segment()]
    for _ in range(depth):
        splits = best_splits(cells, growing, features, least_rows, gain) if growing else {}
        final += [s for i, s in enumerate(growing) if i not in splits]
        growing = [side for i, at in sorted(splits.items()) for side in growing[i].split(*at)]
    return sorted(final + growing, key=lambda s: s.path)


def attendance_segments(clean: DataFrame, calendar: DataFrame) -> DataFrame:
    """Segments by lead time, group size and weekday, with their bounds and the share that attended."""
    cells = materialize(booking_traits(clean, calendar).groupBy(*FEATURES).agg(F.sum("yes").alias("yes"), F.sum("no").alias("no")))
    segments = grow(cells, FEATURES)
    counts = {r["segment"]: r for r in labelled(cells, segments).groupBy("segment")
              .agg(F.sum("yes").alias("yes"), F.sum(F.col("yes") + F.col("no")).alias("rows")).collect()}
    rows = []
    for i, s in enumerate(segments):
        n, yes = (counts[i]["rows"], counts[i]["yes"]) if i in counts else (0, 0)
        rows.append((i + 1, *(b for name in FEATURES for b in s.bounds.get(name, (None, None))), n, yes, yes / n if n else None))
    return clean.sparkSession.createDataFrame(rows, "segment int, lead_from int, lead_to int, group_from long, group_to long, "
                                              "weekday_from int, weekday_to int, rows long, yes long, share_yes double")
