"""Dated history of county-year membership totals as deliveries arrive.

For every delivery time t of a jurisdiction, the county sums are those
computed from the deliveries visible at t (each workbook's latest delivery
with loaded_at <= t).  A new version of a county-year starts when its total
appears or changes; it stays valid until the next version.

Plan.  A jurisdiction's snapshots are numbered in order of time, and everything
that holds for several of them in a row travels as one row with the ``first``
and ``last`` number, never as a row per snapshot:

* a delivery is current from its load until the workbook's next delivery
  (``lead`` over a workbook's few deliveries);
* rows printed with an id are summed per (delivery, county-year) and hold while
  their delivery is current;
* rows without an id hold, for each id of their name, while both their delivery
  is current and a current delivery prints that (name, id) pair.

These parts are brought together by county, and only there, without a further
exchange, is each county-year's total taken for every snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwright.operators import enrolment, ledger, workbooks
from panelwright.sources.sinks import kept

SNAPSHOT = "as_of"
# Totals closer than this (relative) count as unchanged between snapshots;
# it absorbs floating-point summation order, not real revisions.
SAME_TOTAL = 1e-9

KEY = ["jurisdiction", "county_id", "school_year"]


def delivery_rows(rows: DataFrame, manifest: DataFrame, rules: DataFrame, spans: DataFrame) -> DataFrame:
    """Names, ids and totals of the system rows (before backfill) of every delivery, stored for reuse.

    Each row has the ``first`` and ``last`` snapshot at which its delivery is current.
    Copies of a row are removed once only these columns are left, not with all its cells.
    """
    staged = (workbooks.bind_manifest(rows.select("source", "row_no", "cells", "loaded_at"), manifest)
              .filter(F.col("row_no") >= workbooks.FIRST_DATA_ROW)
              .select("jurisdiction", "school_year", "source", "row_no", "loaded_at",
                      F.size("cells").alias("width"), "cells"))
    typed = enrolment.system_rows(staged, rules, counts=["adm_tot"]).select(
        "jurisdiction", "school_year", "source", "row_no", "loaded_at", "name", "id", "adm_tot")
    # Joined before copies are removed, so that both can use the same exchange.
    return kept(typed.join(spans, ["source", "loaded_at"]).distinct(), "delivery_rows")


def latest_rows(typed: DataFrame, spans: DataFrame) -> DataFrame:
    """The ``delivery_rows`` of each workbook's latest delivery."""
    latest = spans.groupBy("source").agg(F.max("loaded_at").alias("loaded_at"))
    return typed.join(latest, ["source", "loaded_at"], "left_semi").drop("loaded_at", "first", "last")


def deliveries_of(rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """(jurisdiction, source, loaded_at) of every delivery, also of those without usable rows, stored for reuse."""
    return kept(workbooks.bind_manifest(rows.select("source", "loaded_at").distinct(), manifest)
                .select("jurisdiction", "source", "loaded_at"), "deliveries")


def snapshot_times(deliveries: DataFrame) -> DataFrame:
    """(jurisdiction, as_of, idx): delivery times of each jurisdiction, numbered in order."""
    return (deliveries.select("jurisdiction", F.col("loaded_at").alias(SNAPSHOT)).distinct()
            .withColumn("idx", F.dense_rank().over(
                Window.partitionBy("jurisdiction").orderBy(SNAPSHOT))))


def current_spans(deliveries: DataFrame) -> DataFrame:
    """(source, loaded_at, first, last): the snapshots at which each delivery is current.

    A delivery is current from its own snapshot up to the one before its
    workbook's next delivery (or the jurisdiction's last snapshot).  The
    snapshots of a jurisdiction are exactly its deliveries' load times, so
    the deliveries number them with the same dense rank as ``snapshot_times``.
    """
    by_time = Window.partitionBy("jurisdiction").orderBy("loaded_at")
    numbered = deliveries.withColumn("first", F.dense_rank().over(by_time))
    following = F.lead("first").over(Window.partitionBy("source").orderBy("loaded_at")) - 1
    latest = F.max("first").over(Window.partitionBy("jurisdiction"))
    return (numbered.select("source", "loaded_at", "first", following.alias("until"), latest.alias("latest"))
            .select("source", "loaded_at", "first", F.coalesce("until", "latest").alias("last")))


def pair_spans(typed: DataFrame, spans: DataFrame | None = None) -> DataFrame:
    """(jurisdiction, name, id, first, last): when current deliveries print a system with an id.

    The spans of one pair do not overlap.  ``spans`` are needed for rows that do not carry their delivery's own.
    """
    if spans is not None:
        typed = typed.join(spans, ["source", "loaded_at"])
    pair = ["jurisdiction", "name", "id"]
    seen = typed.filter(F.col("id").isNotNull()).select(*pair, "first", "last").distinct()
    in_order = Window.partitionBy(*pair).orderBy("first", "last")
    before = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (seen.withColumn("starts", F.coalesce(F.col("first") > before + 1, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*pair, "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run"))


def snapshot_sums(typed: DataFrame, pairs: DataFrame, rules: DataFrame, adm_ledger: DataFrame) -> DataFrame:
    """(jurisdiction, county_id, school_year, idx, adm): county sums at every snapshot, partitioned by county."""
    span = ["first", "last"]
    amounts = typed.select("jurisdiction", "school_year", "name", "id", *span, "adm_tot")

    def county_totals(df: DataFrame) -> DataFrame:
        df = df.withColumn("county_id", F.substring("id", 1, 2))
        adjusted = ledger.apply_adjustments(enrolment.reassign_counties(df, rules), adm_ledger)
        return (adjusted.filter(F.col("county_id").isNotNull())
                .groupBy(*KEY, *span).agg(F.sum("adm_tot").alias("part")))

    per_delivery = county_totals(amounts.filter(F.col("id").isNotNull()).drop("name"))
    named = pairs.withColumnsRenamed({"first": "pair_first", "last": "pair_last"})
    filled = (amounts.filter(F.col("id").isNull()).drop("id").join(named, ["jurisdiction", "name"])
              .withColumns({"first": F.greatest("first", "pair_first"), "last": F.least("last", "pair_last")})
              .filter("first <= last"))
    parts = per_delivery.unionByName(county_totals(filled.drop("name")))
    held = (parts.repartition("jurisdiction", "county_id").groupBy(*KEY)
            .agg(F.array_sort(F.collect_list(F.struct(*span, "part"))).alias("parts"),
                 F.min("first").alias("from"), F.max("last").alias("to")))
    at = F.filter("parts", lambda p: F.col("idx").between(p["first"], p["last"]))
    total = F.aggregate("at", F.lit(0.0), lambda adm, p: adm + F.coalesce(p["part"], F.lit(0.0)))
    return (held.select(*KEY, "parts", F.explode(F.sequence("from", "to")).alias("idx"))
            .select(*KEY, "idx", at.alias("at")).filter(F.size("at") > 0).select(*KEY, "idx", total.alias("adm")))


def county_adm_revision_history(rows: DataFrame, manifest: DataFrame, rules: DataFrame,
                                adm_ledger: DataFrame) -> DataFrame:
    deliveries = deliveries_of(rows, manifest)
    times = snapshot_times(deliveries)
    typed = delivery_rows(rows, manifest, rules, current_spans(deliveries))
    sums = snapshot_sums(typed, pair_spans(typed), rules, adm_ledger)
    w = Window.partitionBy(*KEY).orderBy("idx")
    s = sums.withColumn("prev_adm", F.lag("adm").over(w)).withColumn("prev_idx", F.lag("idx").over(w))
    changed = (F.col("prev_idx").isNull() | (F.col("prev_idx") != F.col("idx") - 1)
               | (F.abs(F.col("adm") - F.col("prev_adm"))
                  > F.lit(SAME_TOTAL) * F.greatest(F.lit(1.0), F.abs("adm"))))
    versions = (s.filter(changed).join(times, ["jurisdiction", "idx"])
                .select(*KEY, F.col(SNAPSHOT).alias("valid_from"), "adm"))
    return versions.select(
        *KEY, "valid_from",
        F.lead("valid_from").over(Window.partitionBy(*KEY).orderBy("valid_from")).alias("valid_to"),
        "adm")
