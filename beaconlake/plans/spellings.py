"""Search demand by keyword, with misspelled keywords counted under the spelling that most visitors use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.operators.edits import MOST_EDITS, query_keys, target_keys
from beaconlake.plans import tables
from beaconlake.session import work_dir

# A correction is searched so many times as often.
TIMES = 10


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def keyword_spellings(typed: DataFrame) -> DataFrame:
    """``keyword``, its ``spelling``, and the searches of both.

    Case and white space do not count. A keyword is corrected to one that is
    searched ten times as often, has the same digits and is up to a quarter of
    its length, two edits at most, away: the most searched, then the closest,
    then the first. Corrections are followed to the end.
    """
    clean = F.trim(F.regexp_replace(F.lower("keyword"), "[ \\t\\n\\r]+", " "))
    words = _stored(typed.select(clean.alias("keyword")).where("keyword <> ''").groupBy("keyword").agg(F.count("*").alias("searches")), "keywords")
    digits = F.regexp_replace("keyword", "[^0-9]", "").alias("digits")
    edits = F.least(F.floor(F.length("keyword") / 4), F.lit(MOST_EDITS)).cast("int")
    asked = words.select("keyword", "searches", digits, edits.alias("edits")).where("edits > 0")
    asked = asked.select("*", F.explode(query_keys(F.col("keyword"), F.col("edits"))).alias("key"))
    # Only what is searched often enough can correct anything.
    known = words.where(F.col("searches") >= TIMES).select(F.col("keyword").alias("correction"), F.col("searches").alias("times"), digits)
    known = known.select("*", F.explode(target_keys(F.col("correction"))).alias("key"))
    away = F.levenshtein("keyword", "correction", MOST_EDITS)
    close = (asked.join(known, ["digits", "key"]).where(F.col("times") >= TIMES * F.col("searches"))
             .select("keyword", "correction", "times", "edits").distinct()
             .select("*", away.alias("away")).where("away between 0 and edits"))
    best = close.groupBy("keyword").agg(F.min(F.struct((-F.col("times")).alias("times"), "away", "correction")).alias("best"))
    links = _stored(best.select("keyword", F.col("best.correction").alias("spelling")), "corrections")
    # Each step doubles how far corrections are followed; searches grow tenfold a link, so there are few.
    while not (further := links.select(F.col("keyword").alias("spelling"), F.col("spelling").alias("next"))).join(links, "spelling", "left_semi").isEmpty():
        links = _stored(links.join(further, "spelling", "left").select("keyword", F.coalesce("next", "spelling").alias("spelling")), "corrections")
    spelled = words.join(links, "keyword", "left").select("keyword", F.coalesce("spelling", "keyword").alias("spelling"), "searches")
    totals = spelled.groupBy("spelling").agg(F.sum("searches").alias("spelling_searches"))
    return spelled.join(totals, "spelling").select("keyword", "spelling", "searches", "spelling_searches")


def keyword_spellings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyword_spellings(tables.typed_searches(spark, data_dir))
