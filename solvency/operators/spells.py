"""How long companies stay in a zone, and which credit events fall into that time.

Everything is keyed by company and calendar year, so events meet the years they fall
into by an equal key, and no company's events are paired with all of its years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from solvency.operators.altman import ZSCORE_TABLE_SQL


def _by_year() -> WindowSpec:
    return Window.partitionBy("ticker").orderBy("year")


def distress_spells(z: DataFrame, events: DataFrame) -> DataFrame:
    """Each run of consecutive calendar years in Distress, with its credit events and how it ended.

    A missing year ends a run. A second report of an event under another source
    counts once; an event without a type is a type of its own.
    """
    scored = z.where(F.col("z_score").isNotNull()).select(
        "ticker", "year", "z_score", "zone",
        F.when(F.lead("year").over(_by_year()) == F.col("year") + 1, F.lead("zone").over(_by_year())).alias("next_zone"))
    # Years of one run keep their distance to their row number.
    distress = scored.where("zone = 'Distress'").withColumn("run", F.col("year") - F.row_number().over(_by_year()))
    per_year = (
        events.select("ticker", F.year("event_date").alias("year"), "event_date", "event_type").distinct()
        .groupBy("ticker", "year").agg(F.count("event_date").alias("events"), F.min("event_date").alias("first_event")))
    return distress.join(per_year, ["ticker", "year"], "left").groupBy("ticker", "run").agg(
        F.min("year").alias("start_year"), F.max("year").alias("end_year"), F.count("year").cast("int").alias("years"),
        F.min("z_score").alias("lowest_z"), F.coalesce(F.sum("events"), F.lit(0)).alias("events"),
        F.min("first_event").alias("first_event"), F.max_by("next_zone", "year").alias("next_zone")).drop("run")


def event_survival(z: DataFrame, events: DataFrame, last_year: int) -> DataFrame:
    """Share of companies without a credit event, per year since they entered a zone.

    ``last_year`` is the last year in which events were observed. A company that has
    had none by then is at risk up to that year and no longer (Kaplan and Meier, 1958).
    """
    scored = z.where(F.col("z_score").isNotNull()).withColumn("before", F.lag("zone").over(_by_year()))
    entries = scored.where("before IS NULL OR before <> zone").select("ticker", "year", "zone")
    event_years = events.select("ticker", F.year("event_date").alias("year")).where(F.col("year") <= last_year).distinct()
    # The next event is the least year that comes later on the company's time line.
    line = entries.unionByName(event_years, allowMissingColumns=True)
    later = _by_year().rangeBetween(1, Window.unboundedFollowing)
    next_event = F.min(F.when(F.col("zone").isNull(), F.col("year"))).over(later)
    followed = line.withColumn("event_year", next_event).where("zone IS NOT NULL").select(
        "zone", (F.coalesce("event_year", F.lit(last_year)) - F.col("year")).alias("years"), F.col("event_year").isNotNull().alias("event"))
    ended = followed.where("years > 0").groupBy("zone", "years").agg(
        F.count("years").alias("entries"), F.count(F.when(F.col("event"), 1)).alias("events"))

    # From here on there is one row per zone and year.
    longest = ended.groupBy("zone").agg(F.max("years").alias("longest"))
    years = longest.select("zone", F.explode(F.sequence(F.lit(1), F.col("longest"))).alias("years"))
    table = years.join(ended, ["zone", "years"], "left").fillna(0, ["entries", "events"])
    by_zone = Window.partitionBy("zone").orderBy("years")
    at_risk = F.sum("entries").over(by_zone.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    kept = table.withColumn("at_risk", at_risk).withColumn("kept", 1 - F.col("events") / F.col("at_risk"))
    return kept.select(
        "zone", F.col("years").alias("years_since_entry"), "at_risk", "events",
        F.product("kept").over(by_zone.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("survival"))


# DuckDB statements of the same results, used as value oracles in tests.
DISTRESS_SPELLS_SQL = f"""
WITH z AS (SELECT * FROM ({ZSCORE_TABLE_SQL}) WHERE z_score IS NOT NULL),
d AS (SELECT * FROM z WHERE zone = 'Distress'),
starts AS (SELECT ticker, year FROM d WHERE (ticker, year - 1) NOT IN (SELECT (ticker, year) FROM d)),
ends AS (SELECT ticker, year FROM d WHERE (ticker, year + 1) NOT IN (SELECT (ticker, year) FROM d)),
s AS (SELECT a.ticker, a.year AS start_year, min(b.year) AS end_year
      FROM starts a JOIN ends b ON a.ticker = b.ticker AND b.year >= a.year GROUP BY a.ticker, a.year),
e AS (SELECT DISTINCT ticker, event_date, event_type FROM credit_events)
SELECT ticker, start_year, end_year, end_year - start_year + 1 AS years,
  (SELECT min(z_score) FROM d WHERE d.ticker = s.ticker AND d.year BETWEEN start_year AND end_year) AS lowest_z,
  (SELECT count(*) FROM e WHERE e.ticker = s.ticker AND year(event_date) BETWEEN start_year AND end_year) AS events,
  (SELECT min(event_date) FROM e WHERE e.ticker = s.ticker AND year(event_date) BETWEEN start_year AND end_year) AS first_event,
  (SELECT min(zone) FROM z WHERE z.ticker = s.ticker AND z.year = end_year + 1) AS next_zone
FROM s
"""

# With 2026 as the last observed year.
EVENT_SURVIVAL_SQL = f"""
WITH z AS (SELECT *, lag(zone) OVER (PARTITION BY ticker ORDER BY year) AS before
           FROM ({ZSCORE_TABLE_SQL}) WHERE z_score IS NOT NULL),
n AS (SELECT zone, year, (SELECT min(year(event_date)) FROM credit_events c
                          WHERE c.ticker = z.ticker AND year(event_date) > z.year AND year(event_date) <= 2026) AS event_year
      FROM z WHERE before IS NULL OR before <> zone),
r AS (SELECT zone, t, count(*) AS at_risk, count(*) FILTER (event_year = year + t) AS events
      FROM n, range(1, 100) AS later(t)
      WHERE year + t <= 2026 AND (event_year IS NULL OR event_year >= year + t) GROUP BY zone, t)
SELECT zone, CAST(t AS INTEGER) AS years_since_entry, at_risk, events,
  product(1 - events / at_risk) OVER (PARTITION BY zone ORDER BY t) AS survival
FROM r
"""
