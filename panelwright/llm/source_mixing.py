"""Mixing sources to target weights along a training curriculum.

Each source gets a share of the mix by weight, no source more than ``max_repeats``
times its own size.  How fast a source is used up follows its schedule, a weight
that changes linearly between given points of training.  The integral of the
schedule is the source's cumulative demand for words; inverting it turns a
document's place within its source into a position in training, and sorting by
position gives the order of the mix.

Within a source documents come in the order of a hash.  The place of a document is the
sum of all sizes before it, added up in two steps: over 65,536 ranges of the hash,
then within a range, so that even a source with most of the rows is spread out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwright.llm.words import WORD_PATTERN

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MAX_REPEATS = 2
#: Points (progress, weight): heavy sources grow towards the end, light ones fade.
SCHEDULES = (((0.0, 1.0), (1.0, 2.0)), ((0.0, 1.0), (1.0, 1.0)), ((0.0, 2.0), (0.5, 1.0), (1.0, 1.0)))


def target_sizes(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Split ``total`` by weight, no part above ``most`` times its size; the excess goes to the others by weight."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_ and total > 0:
        rate = total / sum(weights[i] for i in open_)
        full = {i for i in open_ if rate * weights[i] >= most * sizes[i]}
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else rate * weights[i]
        total -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def schedule_pieces(points: Sequence[tuple[float, float]]) -> list[tuple[float, float, float, float]]:
    """Pieces (demand before, progress, weight, slope) of a schedule whose whole demand is 1."""
    area = sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(points, points[1:]))
    pieces, before = [], 0.0
    for (t0, w0), (t1, w1) in zip(points, points[1:]):
        pieces.append((before, t0, w0 / area, (w1 - w0) / area / (t1 - t0)))
        before += (t1 - t0) * (w0 + w1) / 2 / area
    return pieces


_PROGRESS = """transform(array(element_at(filter(pieces, p -> p.demand <= {y}), -1)), p ->
    p.progress + case when {y} <= p.demand then 0.0
                      else 2 * ({y} - p.demand) / (p.weight + sqrt(greatest(p.weight * p.weight + 2 * p.slope * ({y} - p.demand), 0.0))) end)[0]"""


def plan_mix(docs: DataFrame, keep: list[str] | None = None, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
             max_repeats: int = MAX_REPEATS, schedules: Sequence = SCHEDULES) -> DataFrame:
    """What the mix takes of every document.

    Returns the columns ``keep`` (default doc_id), ``size`` (words; 0 for null),
    ``source_size``, ``target`` and ``draws``: for each time the document is used, the
    words taken and the position in training from 0 to 1.  Sources are ordered by
    code point, null last, and take ``weights`` and ``schedules`` in turn.  The last
    document of a source's last pass may be taken in part, so sources meet their targets to
    the word.  One row per source is held by Spark's driver.
    """
    keep = keep or ["doc_id"]
    order = F.xxhash64("doc_id", "text")
    rows = docs.select(F.struct(*keep).alias("kept"), F.col("source").cast("string").alias("source"), order.alias("order"),
                       F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"))
    rows = rows.withColumn("range", F.shiftright("order", 48))
    ranges = (rows.groupBy("source", "range").agg(F.sum("size").alias("words"))
              .withColumn("before", F.sum("words").over(Window.partitionBy("source").orderBy("range")) - F.col("words")))
    found = sorted(rows.groupBy("source").agg(F.sum("size").alias("n")).collect(), key=lambda r: (r.source is None, r.source))
    sizes = [r.n for r in found]
    used = [weights[i % len(weights)] for i in range(len(sizes))]
    targets = target_sizes(sizes, used, share * sum(sizes), max_repeats)
    spark = docs.sparkSession
    plan = spark.createDataFrame(
        [(r.source, n, t, schedule_pieces(schedules[i % len(schedules)])) for i, (r, n, t) in enumerate(zip(found, sizes, targets))],
        "plan_source string, source_size long, target double, "
        "pieces array<struct<demand: double, progress: double, weight: double, slope: double>>")
    offsets = (ranges.join(plan, F.col("source").eqNullSafe(F.col("plan_source")))
               .select(F.col("source").alias("o_source"), F.col("range").alias("o_range"), "before", "source_size", "target", "pieces"))
    within = Window.partitionBy("source", "range").orderBy("order", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = (rows.withColumn("within", F.sum("size").over(within) - F.col("size"))
              .join(offsets, F.col("source").eqNullSafe(F.col("o_source")) & (F.col("range") == F.col("o_range")))
              .withColumn("place", F.col("before") + F.col("within")))
    passes = [f"named_struct('words', greatest(0L, least(size, cast(round(target) as long) - {k} * source_size - place)), "
              f"'y', least(1.0D, (place + {k} * source_size) / greatest(target, 1.0D)))" for k in range(max_repeats)]
    draws = f"""transform(filter(array({', '.join(passes)}), d -> d.words > 0),
                          d -> named_struct('words', d.words, 'position', {_PROGRESS.format(y='d.y')}))"""
    return placed.select("kept.*", "size", "source_size", "target", F.expr(draws).alias("draws"))


def in_training_order(plan: DataFrame, keep: list[str]) -> DataFrame:
    """The mix that ``plan`` (of ``plan_mix``) describes: a row per use of a document, sorted by position in training.

    Has the columns ``keep`` of the plan, ``words`` and ``position``.  Uses at one position come in the order of ``keep``.
    """
    drawn = plan.select(*keep, F.inline("draws"))
    return drawn.repartitionByRange("position").sortWithinPartitions("position", *keep)


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of the mix with the columns of ``docs``, sorted by position in training.

    A document used twice is there twice; one taken in part is there whole.
    """
    drawn = plan_mix(docs.withColumn("__row", F.struct(*docs.columns)), ["__row"], **options)
    return in_training_order(drawn, ["__row"]).select("__row.*")
