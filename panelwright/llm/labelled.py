"""Measures of a bounded sample of labelled documents, for fitting filters."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.llm.text_statistics import RATIOS, describe, with_ratios

#: Most labelled documents a filter is fitted on.
MAX_LABELLED = 20_000


def labelled_measures(docs: DataFrame, labels: DataFrame, label: str, max_rows: int = MAX_LABELLED,
                      where: Column | None = None) -> pd.DataFrame:
    """One row per sampled labelled document: doc_id, the 0/1 label and all measures.

    ``labels`` rows are chosen by a hash of their doc_id, so reruns agree; rows
    without a label or doc_id are left out, and of repeated ids the smallest
    label and one text count.  At most ``max_rows`` ids are broadcast and
    returned, however large the tables are.
    """
    chosen = labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
    if where is not None:
        chosen = chosen.filter(where)
    chosen = chosen.groupBy("doc_id").agg(F.min("label").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    measured = with_ratios(describe(texts, ["doc_id", "label"])).dropDuplicates(["doc_id"])
    return measured.select("doc_id", "label", *RATIOS).toPandas().sort_values("doc_id", ignore_index=True)
