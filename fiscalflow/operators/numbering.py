"""Numbers missing from companies' own document series, read from access keys.

Whoever holds a document knows its key, so keys of all companies, events and
manifests count together. Series are gone through in blocks of numbers, and the
blocks' ends then compared, so that no task holds a whole series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fiscalflow.functions import dates, ids

SERIES = ["company_id", "doc_type", "series"]
BLOCK = 100_000  # numbers


def known_numbers(keys: DataFrame, companies: DataFrame) -> DataFrame:
    """Each number that registered companies have used, with the first and last month of its keys."""
    k = F.col("doc_key")
    model = F.substring(k, 21, 2)
    parts = keys.filter(k.rlike("^[0-9]{44}$")).select(
        F.substring(k, 7, 14).alias("_issuer"), F.when(model == "55", "NFe").when(model == "57", "CTe").alias("doc_type"),
        F.substring(k, 23, 3).cast("int").alias("series"), F.substring(k, 26, 9).cast("long").alias("number"), dates.key_month(k).alias("month"),
    )
    issuers = companies.select("company_id", ids.pad14(F.col("company_id")).alias("_issuer")).distinct()
    return parts.filter("doc_type is not null").join(issuers, "_issuer").groupBy(*SERIES, "number").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month")
    )


def numbering_gaps(numbers: DataFrame, block: int = BLOCK) -> DataFrame:
    """Runs of unknown numbers between two known ones, with the months of the documents around them."""
    placed = numbers.withColumn("_block", F.floor(F.col("number") / block))
    after = F.struct("number", "last_month")
    inside = Window.partitionBy(*SERIES, "_block").orderBy("number")
    pairs = placed.select(*SERIES, "number", "first_month", F.lead(after).over(inside).alias("next"))
    ends = placed.groupBy(*SERIES, "_block").agg(
        F.min(after).alias("low"), F.max(F.struct("number", "first_month")).alias("high")
    )
    between = ends.select(
        *SERIES, "high.number", "high.first_month", F.lead("low").over(Window.partitionBy(*SERIES).orderBy("_block")).alias("next")
    )
    found = pairs.union(between).filter(F.col("next.number") > F.col("number") + 1)
    return found.select(
        *SERIES, (F.col("number") + 1).alias("first_number"), (F.col("next.number") - 1).alias("last_number"),
        (F.col("next.number") - F.col("number") - 1).alias("numbers"), F.col("first_month").alias("from_month"), F.col("next.last_month").alias("to_month"),
    )
