"""Backtests of the scores against observed credit events.

A company-year is labelled 1 when its company has a credit event in the
following window of calendar years (by default the next two). Labels are
built by expanding each distinct (ticker, event year) into the company-years
it labels and joining on the full key, so no event is ever paired with every
year of its company.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solvency.config import AS_CODED, DEFAULT_BANDS, DEFAULT_EVENT_WINDOW, CompositeProfile, EventWindow, RiskBands
from solvency.functions import scores
from solvency.operators.altman import KEY
from solvency.operators.composite import PILLARS, distress_ranking
from solvency.operators.logistic import fit_logistic, softplus
from solvency.operators.ranking import rank_within

DECILES = 10


def labelled_years(events: DataFrame, window: EventWindow = DEFAULT_EVENT_WINDOW) -> DataFrame:
    """Distinct (ticker, year) keys that an event in year+first..year+last labels."""
    event_years = events.select("ticker", F.year("event_date").alias("_ey")).distinct()
    return event_years.select(
        "ticker", F.explode(F.sequence(F.col("_ey") - window.last, F.col("_ey") - window.first)).alias("year")
    ).distinct()


def with_event_label(rows: DataFrame, events: DataFrame, window: EventWindow = DEFAULT_EVENT_WINDOW) -> DataFrame:
    hits = labelled_years(events, window).withColumn("_hit", F.lit(1))
    return rows.join(hits, KEY, "left").withColumn("event", F.coalesce(F.col("_hit"), F.lit(0))).drop("_hit")


def scored_years(scored: DataFrame, bands: RiskBands = DEFAULT_BANDS) -> DataFrame:
    """Composite rows, which carry their Z-score and zone, with the risk band."""
    return (
        scored.select("ticker", "year", "composite_score", "distress_probability", "z_score", "zone")
        .withColumn("risk_band", scores.risk_band(F.col("distress_probability"), bands))
    )


def event_backtest(scored: DataFrame, events: DataFrame,
                   window: EventWindow = DEFAULT_EVENT_WINDOW, bands: RiskBands = DEFAULT_BANDS) -> DataFrame:
    """Event rate per zone and per risk band, in one aggregation."""
    rows = with_event_label(scored_years(scored, bands), events, window)
    groupings = F.array(
        F.struct(F.lit("zone").alias("grouping"), F.col("zone").alias("label")),
        F.struct(F.lit("risk_band").alias("grouping"), F.col("risk_band").alias("label")),
    )
    return (
        rows.select(F.explode(groupings).alias("g"), "event")
        .groupBy("g.grouping", "g.label")
        .agg(F.count(F.lit(1)).alias("company_years"), F.sum("event").cast("long").alias("with_event"))
        .withColumn("event_rate", F.col("with_event") / F.col("company_years"))
    )


def calibration_table(composite: DataFrame, events: DataFrame, window: EventWindow = DEFAULT_EVENT_WINDOW,
                      groups: int = DECILES) -> DataFrame:
    """Composite-score deciles: predicted probability against observed event rate.

    Rows are numbered in one global order with ``rank_within`` (range
    partitioned, so no single task sorts them all), then cut into groups of
    consecutive rows whose sizes differ by at most one, larger groups first.
    """
    rows = with_event_label(
        composite.where(F.col("composite_score").isNotNull())
        .select("ticker", "year", "composite_score", "distress_probability"),
        events, window,
    )
    numbered = rank_within(rows, [], ["composite_score", "ticker", "year"], rank_col="_r",
                           ties="row_number", total_col="_n")
    q = F.floor(F.col("_n") / groups)
    m = F.col("_n") - q * groups
    big = m * (q + 1)
    decile = F.when(F.col("_r") <= big, F.ceil(F.col("_r") / (q + 1))).otherwise(
        m + F.ceil((F.col("_r") - big) / q)
    )
    return numbered.withColumn("decile", decile.cast("int")).groupBy("decile").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("composite_score").alias("min_score"),
        F.max("composite_score").alias("max_score"),
        F.avg("distress_probability").alias("mean_probability"),
        F.avg("event").alias("observed_rate"),
    )


def _mean_log_loss(rows: DataFrame, k, midpoint) -> F.Column:
    """Mean negative log-likelihood of p = 1 / (1 + exp(k (x - midpoint))).

    With t = k (x - m): -log p = softplus(t) and -log(1 - p) = softplus(t) - t,
    computed stably as max(t, 0) + log1p(exp(-|t|)).
    """
    t = F.lit(k) * (F.col("composite_score") - F.lit(midpoint))
    softplus = F.greatest(t, F.lit(0.0)) + F.log1p(F.exp(-F.abs(t)))
    return F.avg(softplus - (F.lit(1.0) - F.col("event")) * t)


def distress_calibration(composite: DataFrame, events: DataFrame, window: EventWindow = DEFAULT_EVENT_WINDOW,
                         default_k: float = 0.1, default_midpoint: float = 50.0) -> DataFrame:
    """Maximum-likelihood logistic map from composite score to event probability.

    Fitted with Spark ML's unregularised binomial logistic regression; its
    intercept b0 and slope b1 give k = -b1 and midpoint = -b0 / b1.
    """
    rows = with_event_label(
        composite.where(F.col("composite_score").isNotNull()).select("ticker", "year", "composite_score"),
        events, window,
    ).select("composite_score", F.col("event").cast("double").alias("event"))
    features = VectorAssembler(inputCols=["composite_score"], outputCol="features").transform(rows)
    model = LogisticRegression(
        featuresCol="features", labelCol="event", regParam=0.0, elasticNetParam=0.0,
        maxIter=500, tol=1e-12, family="binomial", standardization=True,
    ).fit(features)
    b1 = float(model.coefficients[0])
    b0 = float(model.intercept)
    k = -b1
    midpoint = -b0 / b1 if b1 != 0 else float("nan")
    return rows.agg(
        F.lit(k).alias("k"),
        F.lit(midpoint).alias("midpoint"),
        _mean_log_loss(rows, k, midpoint).alias("log_loss"),
        _mean_log_loss(rows, default_k, default_midpoint).alias("default_log_loss"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("event").cast("long").alias("events"),
    )


def calibrated_ranking(scored: DataFrame, events: DataFrame, window: EventWindow = DEFAULT_EVENT_WINDOW,
                       bands: RiskBands = DEFAULT_BANDS) -> DataFrame:
    """``distress_ranking`` under the logistic fitted on observed credit events.

    If one cut through the scores parts company-years with an event from those
    without, no fit exists and every probability is null.
    """
    labelled = with_event_label(scored.where(F.col("composite_score").isNotNull()).select("ticker", "year", "composite_score"),
                                events, window)
    ends = {r.event: r for r in labelled.groupBy("event").agg(
        F.min("composite_score").alias("low"), F.max("composite_score").alias("high")).collect()}
    calibrated = F.lit(None).cast("double")
    if len(ends) == 2 and ends[1].high > ends[0].low and ends[0].high > ends[1].low:
        fit = distress_calibration(scored, events, window).first()
        calibrated = scores.distress_probability(F.col("composite_score"), fit.k, fit.midpoint)
    rows = scored.withColumnRenamed("distress_probability", "default_probability")
    return distress_ranking(rows.withColumn("distress_probability", calibrated), bands, keep=("default_probability",))


def walk_forward_validation(composite: DataFrame, events: DataFrame, window: EventWindow = DEFAULT_EVENT_WINDOW,
                            default_k: float = 0.1, default_midpoint: float = 50.0) -> DataFrame:
    """Each year scored by a logistic fitted only on years whose outcomes were known by then.

    A test year has no fit where one cut through the training scores parts the
    two labels. All years are fitted together, and scores are ranked within a year
    without sending the year to one task.
    """
    spark, c = composite.sparkSession, F.col
    rows = with_event_label(
        composite.where(c("composite_score").isNotNull()).select("ticker", "year", "composite_score"), events, window)
    ranked = rank_within(rows, ["year"], ["composite_score"], rank_col="position")
    equal = ranked.groupBy("year", "composite_score", "position").agg(
        F.count("event").alias("n"), F.sum("event").alias("hits")).checkpoint()

    years = [r.year for r in equal.select("year").distinct().collect()]
    later = F.filter(F.array(*map(F.lit, years)), lambda y: y >= c("year") + window.last)
    training = rows.select(F.explode(later).alias("fold"), (c("composite_score") / 100).alias("score"), "event")
    hit, clear = (F.when(c("event") == label, c("score")) for label in (1, 0))
    folds = training.groupBy("fold").agg(
        F.count("event").alias("rows"),
        ((F.max(hit) > F.min(clear)) & (F.max(clear) > F.min(hit))).alias("mixed")).collect()
    mixed = [r.fold for r in folds if r.mixed]
    fits = fit_logistic(training.where(c("fold").isin(mixed)), ["score"]) if mixed else {}
    fitted = spark.createDataFrame(
        [(r.fold, r.rows, *((float(-b[1] / 100), float(-100 * b[0] / b[1])) if (b := fits.get(r.fold)) is not None else (None, None)))
         for r in folds], "test_year int, training_rows bigint, k double, midpoint double")

    def loss(k: Column, midpoint: Column) -> Column:
        t = k * (c("composite_score") - midpoint)
        return F.sum(c("n") * softplus(t) - (c("n") - c("hits")) * t) / F.sum("n")

    hits, others = F.sum("hits"), F.sum(c("n") - c("hits"))
    # Equal scores share the mean of their positions.
    above = F.sum(c("hits") * (c("position") + (c("n") - 1) / 2)) - hits * (hits + 1) / 2
    return equal.join(F.broadcast(fitted), c("year") == c("test_year")).groupBy("test_year", "training_rows", "k", "midpoint").agg(
        F.sum("n").alias("test_rows"), hits.alias("test_events"), loss(c("k"), c("midpoint")).alias("log_loss"),
        loss(F.lit(default_k), F.lit(default_midpoint)).alias("default_log_loss"),
        F.when(hits * others > 0, 1 - above / (hits * others)).alias("auc"),
    ).select("test_year", "training_rows", "test_rows", "test_events", "k", "midpoint", "log_loss", "default_log_loss", "auc")


def pillar_weight_calibration(composite: DataFrame, events: DataFrame, window: EventWindow = DEFAULT_EVENT_WINDOW,
                              profile: CompositeProfile = AS_CODED, ridge: float = 0.001) -> DataFrame:
    """What observed credit events say the four pillar scores should weigh.

    A positive coefficient means that a higher score lowers the risk. Where all
    company-years have the same label there is nothing to learn and no row.
    """
    names = [f"{p}_score" for p in PILLARS]
    rows = with_event_label(composite.dropna(subset=names).select("ticker", "year", *names), events, window)
    rows = rows.select(F.lit(0).alias("fold"), "event", *[(F.col(n) / 100).alias(n) for n in names])
    terms = []
    if rows.select("event").distinct().count() == 2:
        intercept, *found = (-fit_logistic(rows, names, ridge)[0]).tolist()
        terms = [("intercept", intercept, None, None)] + [
            (n, b, b / sum(found), getattr(profile, p)) for n, b, p in zip(names, found, PILLARS, strict=True)]
    return composite.sparkSession.createDataFrame(terms, "term string, coefficient double, weight double, coded_weight double")


def event_warnings(scored: DataFrame, events: DataFrame,
                   bands: RiskBands = DEFAULT_BANDS) -> DataFrame:
    """For each distinct event, the company's last scores from an earlier year.

    An as-of join written as a union and a window: score rows and event rows
    of a ticker are ordered by year, events before scores of the same year, and
    each event takes the last score seen before it.
    """
    distinct_events = events.select("ticker", "event_date", "event_type").distinct()
    score_rows = scored_years(scored, bands).select(
        "ticker", F.col("year").alias("_at"), F.lit(1).alias("_kind"),
        F.struct("year", "z_score", "zone", "distress_probability", "risk_band").alias("_score"),
        F.lit(None).cast("date").alias("event_date"), F.lit(None).cast("string").alias("event_type"),
    )
    event_rows = distinct_events.select(
        "ticker", F.year("event_date").alias("_at"), F.lit(0).alias("_kind"),
        F.lit(None).cast(score_rows.schema["_score"].dataType).alias("_score"),
        "event_date", "event_type",
    )
    so_far = Window.partitionBy("ticker").orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    return (
        score_rows.unionByName(event_rows)
        .withColumn("_last", F.last("_score", ignorenulls=True).over(so_far))
        .where(F.col("_kind") == 0)
        .select(
            "ticker", "event_date", "event_type",
            F.col("_last.year").alias("last_year"),
            F.col("_last.z_score").alias("z_score"),
            F.col("_last.zone").alias("zone"),
            F.col("_last.distress_probability").alias("distress_probability"),
            F.col("_last.risk_band").alias("risk_band"),
        )
    )


def _events_sql():
    from solvency.operators.altman import ZSCORE_TABLE_SQL
    from solvency.operators.composite import COMPOSITE_SQL

    labelled = f"""
c AS ({COMPOSITE_SQL}), z AS ({ZSCORE_TABLE_SQL}),
ly AS (SELECT DISTINCT ticker, CAST(year(event_date) AS INTEGER) - 2 AS year FROM credit_events
       UNION SELECT DISTINCT ticker, CAST(year(event_date) AS INTEGER) - 1 FROM credit_events),
r AS (SELECT c.ticker, c.year, c.composite_score, c.distress_probability, z.z_score, z.zone,
        CASE WHEN c.distress_probability >= 70.0 THEN 'High Risk'
             WHEN c.distress_probability >= 40.0 THEN 'Moderate Risk' ELSE 'Low Risk' END AS risk_band,
        CASE WHEN ly.ticker IS NULL THEN 0 ELSE 1 END AS event
      FROM c LEFT JOIN z ON c.ticker = z.ticker AND c.year = z.year
      LEFT JOIN ly ON ly.ticker = c.ticker AND ly.year = c.year)"""
    backtest = f"""
WITH {labelled},
g AS (SELECT 'zone' AS grouping, zone AS label, event FROM r
      UNION ALL SELECT 'risk_band', risk_band, event FROM r)
SELECT grouping, label, count(*) AS company_years, sum(event)::BIGINT AS with_event,
  sum(event) / count(*) AS event_rate
FROM g GROUP BY grouping, label
"""
    calibration = f"""
WITH {labelled},
d AS (SELECT *, CAST(ntile(10) OVER (ORDER BY composite_score, ticker, year) AS INTEGER) AS decile
      FROM r WHERE composite_score IS NOT NULL)
SELECT decile, count(*) AS rows, min(composite_score) AS min_score, max(composite_score) AS max_score,
  avg(distress_probability) AS mean_probability, avg(event) AS observed_rate
FROM d GROUP BY decile
"""
    warnings = f"""
WITH {labelled},
e AS (SELECT DISTINCT ticker, event_date, event_type FROM credit_events),
l AS (SELECT e.*, (SELECT max(r.year) FROM r WHERE r.ticker = e.ticker
                   AND r.year < year(e.event_date)) AS last_year FROM e)
SELECT l.ticker, l.event_date, l.event_type, l.last_year, r.z_score, r.zone, r.distress_probability,
  r.risk_band
FROM l LEFT JOIN r ON r.ticker = l.ticker AND r.year = l.last_year
"""
    return backtest, calibration, warnings


# DuckDB statements of the backtest queries, used as value oracles in tests.
EVENT_BACKTEST_SQL, CALIBRATION_TABLE_SQL, EVENT_WARNINGS_SQL = _events_sql()
