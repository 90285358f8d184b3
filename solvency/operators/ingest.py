"""From landed vendor statement lines to company-year base-table rows.

A landed line is one vendor figure: ``(ticker, statement, line_item,
period_end, value)`` plus delivery metadata. Fetch runs re-send lines, and a
re-sent line may carry a restated value, so the current figure of a fact is
the line with the greatest ``(fetched_at, line_id)``. That choice is a max,
which is associative: partial maxima merge, so the same aggregation serves a
full load, a resumed load and a stream, and hot keys (one conglomerate
re-sending its core lines many times) are reduced map-side before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solvency.config import CORE_LABELS
from solvency.functions.numeric import (
    DECIMAL_PATTERN,
    INFINITY_PATTERN,
    is_readable_amount,
    parse_amount,
    zero_fill,
)
from solvency.schemas import PANEL_COLUMNS

FACT_KEY = ["ticker", "statement", "line_item", "period_end"]
PERIOD_KEY = ["ticker", "period_end"]
LINE_COLUMNS = ["line_id", "batch_id", "ticker", "statement", "line_item", "period_end", "value", "fetched_at"]

# A period end written as four-digit year, two-digit month and day.
PERIOD_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Null, empty or only white space.
BLANK_PATTERN = r"^\s*$"


def reject_reason(ticker: Column, period_end: Column, parsed_date: Column) -> Column:
    """Why a line cannot be loaded, or null when it can."""
    no_ticker = ticker.isNull() | ticker.rlike(BLANK_PATTERN)
    real_date = period_end.rlike(PERIOD_PATTERN) & parsed_date.isNotNull()
    return (
        F.when(no_ticker, F.lit("no_ticker"))
        .when(period_end.isNull() | ~real_date, F.lit("bad_period"))
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Lines with ``reason`` (null when loadable) and the period end parsed once."""
    return lines.withColumn("_date", F.try_to_date(F.col("period_end"), "yyyy-MM-dd")).withColumn(
        "reason", reject_reason(F.col("ticker"), F.col("period_end"), F.col("_date"))
    )


def accepted_lines(lines: DataFrame) -> DataFrame:
    """Loadable lines, with ``period_end`` as a date."""
    return (
        classify_lines(lines)
        .where(F.col("reason").isNull())
        .withColumn("period_end", F.col("_date"))
        .drop("reason", "_date")
    )


def ingest_rejects(lines: DataFrame) -> DataFrame:
    """One row per distinct rejected line, with its reason; copies count once."""
    return (
        classify_lines(lines)
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["line_id"])
        .select(*LINE_COLUMNS, "reason")
    )


def _current(*extra: str) -> Column:
    """Struct whose max is the current delivery: latest fetched_at, then line_id."""
    return F.struct("fetched_at", "line_id", *extra)


def current_facts(lines: DataFrame) -> DataFrame:
    """Current delivery of every accepted fact, keeping its raw value text."""
    return (
        accepted_lines(lines)
        .groupBy(*FACT_KEY)
        .agg(
            F.max(_current("value")).alias("cur"),
            F.count_distinct("line_id").alias("deliveries"),
        )
        .select(
            *FACT_KEY,
            F.col("cur.value").alias("value_text"),
            F.col("cur.line_id").alias("line_id"),
            F.col("cur.fetched_at").alias("fetched_at"),
            "deliveries",
        )
    )


def statement_facts(lines: DataFrame) -> DataFrame:
    """Current value of every accepted fact, parsed to a double."""
    return current_facts(lines).select(
        *FACT_KEY, parse_amount(F.col("value_text")).alias("value"), "line_id", "fetched_at", "deliveries"
    )


def restated_facts(lines: DataFrame) -> DataFrame:
    """Facts whose deliveries carry at least two different parsed values."""
    deliveries = (
        accepted_lines(lines)
        .groupBy(*FACT_KEY, "line_id")
        .agg(F.max("fetched_at").alias("fetched_at"), F.max("value").alias("value"))
        .withColumn("parsed", parse_amount(F.col("value")))
    )
    return (
        deliveries.groupBy(*FACT_KEY)
        .agg(
            F.min(_current("parsed")).alias("first"),
            F.max(_current("parsed")).alias("cur"),
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct("parsed").alias("distinct_values"),
        )
        .where(F.col("distinct_values") >= 2)
        .select(
            *FACT_KEY,
            F.col("first.parsed").alias("first_value"),
            F.col("cur.parsed").alias("current_value"),
            "deliveries", "distinct_values",
            F.col("first.fetched_at").alias("first_fetched_at"),
            F.col("cur.fetched_at").alias("current_fetched_at"),
        )
    )


def is_core_label(statement: Column, line_item: Column) -> Column:
    return reduce(
        lambda a, b: a | b,
        [(statement == lab.statement) & (line_item == lab.line_item) for lab in CORE_LABELS],
    )


def label_catalog(facts: DataFrame) -> DataFrame:
    """Per (statement, label): companies, facts and periods that carry it."""
    return facts.groupBy("statement", "line_item").agg(
        F.count_distinct("ticker").alias("companies"),
        F.count(F.lit(1)).alias("facts"),
        F.count_distinct("period_end").alias("periods"),
        F.min("period_end").alias("min_period"),
        F.max("period_end").alias("max_period"),
    ).withColumn("is_core", is_core_label(F.col("statement"), F.col("line_item")))


def unlisted_tickers(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Tickers with facts but no universe row; aggregated before the anti-join."""
    per_ticker = facts.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("facts"),
        F.min("period_end").alias("first_period"),
        F.max("period_end").alias("last_period"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return per_ticker.join(companies.select("ticker"), "ticker", "left_anti")


def period_matrix(accepted: DataFrame, *also: str) -> DataFrame:
    """One row per (ticker, period_end): whether an income fact exists, and the
    current delivery of each core label as ``struct(fetched_at, line_id, value)``.

    Built in one aggregation straight from accepted lines. Two matrices merge
    with ``merge_period_matrices``, which is how loads resume and stream.
    Columns named in ``also`` extend the key.
    """
    relevant = accepted.where(
        (F.col("statement") == "income") | F.col("line_item").isin([lab.line_item for lab in CORE_LABELS])
    )
    aggs = [F.max(F.col("statement") == "income").alias("has_income")]
    for lab in CORE_LABELS:
        hit = (F.col("statement") == lab.statement) & (F.col("line_item") == lab.line_item)
        aggs.append(F.max(F.when(hit, _current("value"))).alias(lab.column))
    return relevant.groupBy(*PERIOD_KEY, *also).agg(*aggs)


def merge_period_matrices(*matrices: DataFrame) -> DataFrame:
    """Combine partial matrices; the result equals the matrix of all their lines."""
    union = reduce(lambda a, b: a.unionByName(b), matrices)
    return union.groupBy(*PERIOD_KEY).agg(
        F.max("has_income").alias("has_income"),
        *[F.max(lab.column).alias(lab.column) for lab in CORE_LABELS],
    )


def income_periods(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("statement") == "income").select("ticker", "period_end").distinct()


def fiscal_year_changes(facts: DataFrame) -> DataFrame:
    """Company-years holding two or more income period ends."""
    return (
        income_periods(facts)
        .groupBy("ticker", F.year("period_end").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("periods"),
            F.max("period_end").alias("kept_period"),
            F.min("period_end").alias("earliest_period"),
        )
        .where(F.col("periods") >= 2)
    )


def missing_items_report(matrix: DataFrame) -> DataFrame:
    """Core labels absent or unreadable in each income period.

    Works on the period matrix, so it needs no join: the twelve label slots of
    each period are unpivoted and checked.
    """
    slots = [
        F.struct(
            F.lit(lab.statement).alias("statement"),
            F.lit(lab.line_item).alias("line_item"),
            F.when(F.col(lab.column).isNull(), F.lit("absent"))
            .when(~F.coalesce(is_readable_amount(F.col(f"{lab.column}.value")), F.lit(False)),
                  F.lit("unreadable"))
            .alias("status"),
        )
        for lab in CORE_LABELS
    ]
    return (
        matrix.where("has_income")
        .select("ticker", "period_end", F.explode(F.array(*slots)).alias("s"))
        .where(F.col("s.status").isNotNull())
        .select("ticker", "period_end", "s.statement", "s.line_item", "s.status")
    )


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """Latest quote per ticker by quoted_at, then quote_id; null or NaN cap is 0.0."""
    return (
        quotes.groupBy("ticker")
        .agg(F.max(F.struct("quoted_at", "quote_id", "market_cap")).alias("q"))
        .select(
            "ticker",
            F.col("q.quote_id").alias("quote_id"),
            F.col("q.quoted_at").alias("quoted_at"),
            zero_fill(F.col("q.market_cap")).alias("market_cap"),
        )
    )


def period_figures(matrix: DataFrame, *also: str) -> DataFrame:
    """The twelve core values of each income period, zero-filled."""
    values = [zero_fill(parse_amount(F.col(f"{lab.column}.value"))).alias(lab.column) for lab in CORE_LABELS]
    return matrix.where("has_income").select("ticker", *also, F.year("period_end").alias("year"), "period_end", *values)


def company_years(figures: DataFrame, quotes_latest: DataFrame, *also: str) -> DataFrame:
    """Base-table rows per company and year, and per value of the columns in ``also``.

    With two periods in one calendar year the later one gives the whole row.
    Market cap is the company's latest quote on every year.
    """
    cols = [lab.column for lab in CORE_LABELS]
    per_year = (
        figures.groupBy("ticker", *also, "year")
        .agg(F.max(F.struct("period_end", *cols)).alias("r"))
        .select("ticker", *also, "year", *[F.col(f"r.{c}").alias(c) for c in cols])
        .withColumn("working_capital", F.col("current_assets") - F.col("current_liabilities"))
        .withColumn("free_cash_flow", F.col("operating_cash_flow") - F.abs(F.col("capital_expenditure")))
    )
    caps = quotes_latest.select("ticker", *also, "market_cap")
    return (
        per_year.join(caps, ["ticker", *also], "left")
        .withColumn("market_cap", F.coalesce(F.col("market_cap"), F.lit(0.0)))
        .select("ticker", *also, "year", *PANEL_COLUMNS)
    )


def statement_panel(matrix: DataFrame, quotes_latest: DataFrame) -> DataFrame:
    """Company-year base-table rows built from a period matrix and latest quotes."""
    return company_years(period_figures(matrix), quotes_latest)


def build_panel(lines: DataFrame, quotes: DataFrame) -> DataFrame:
    """statement_panel straight from landed lines and quotes."""
    return statement_panel(period_matrix(accepted_lines(lines)), latest_quotes(quotes))


def matrix_lines(matrices: DataFrame) -> DataFrame:
    """Statement matrices as landed lines, one per cell.

    A matrix row holds one line item under several period ends. A missing cell
    is null; cells beyond the period ends are left out. A cell's line id is its
    row and place, so the later delivery wins as among landed lines.
    """
    cells = F.transform("period_ends", lambda end, i: F.struct(end.alias("period_end"), F.get("cells", i).alias("value")))
    return matrices.select("*", F.posexplode(cells).alias("place", "cell")).select(
        F.struct("row_id", "place").alias("line_id"), F.col("matrix_id").alias("batch_id"), "ticker", "statement",
        "line_item", "cell.period_end", F.col("cell.value").cast("string").alias("value"), "fetched_at")


# DuckDB statements of the ingest queries, used as value oracles in tests.
def _sql_trim(col: str) -> str:
    return f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"


def sql_readable(col: str) -> str:
    t = _sql_trim(col)
    return f"(regexp_matches({t}, '{DECIMAL_PATTERN}') OR regexp_matches({t}, '{INFINITY_PATTERN}'))"


def sql_parse(col: str) -> str:
    t = _sql_trim(col)
    return (
        f"CASE WHEN regexp_matches({t}, '{DECIMAL_PATTERN}') THEN TRY_CAST({t} AS DOUBLE) "
        f"WHEN regexp_matches({t}, '{INFINITY_PATTERN}') THEN "
        f"CASE WHEN {t} LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END ELSE 0.0 END"
    )



_REASON_SQL = f"""
CASE WHEN ticker IS NULL OR regexp_matches(ticker, '{BLANK_PATTERN}') THEN 'no_ticker'
     WHEN period_end IS NULL OR NOT regexp_matches(period_end, '{PERIOD_PATTERN}')
       OR try_strptime(period_end, '%Y-%m-%d') IS NULL THEN 'bad_period' END
"""

INGEST_REJECTS_SQL = f"""
WITH c AS (SELECT DISTINCT *, {_REASON_SQL} AS reason FROM statement_lines)
SELECT line_id, batch_id, ticker, statement, line_item, period_end, value, fetched_at, reason
FROM c WHERE reason IS NOT NULL
"""

# Matrix cells in the form of landed lines.
MATRIX_LINES_SQL = """
SELECT row_id * 100000 + i AS line_id, matrix_id AS batch_id, ticker, statement, line_item,
  period_ends[i] AS period_end, CAST(cells[i] AS VARCHAR) AS value, fetched_at
FROM statement_matrices, unnest(range(1, len(period_ends) + 1)) AS places(i)
"""

ACCEPTED_SQL = f"""
SELECT line_id, batch_id, ticker, statement, line_item, CAST(period_end AS DATE) AS period_end,
  value, fetched_at
FROM (SELECT *, {_REASON_SQL} AS reason FROM statement_lines) WHERE reason IS NULL
"""

CURRENT_FACTS_SQL = f"""
WITH a AS ({ACCEPTED_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY ticker, statement, line_item, period_end
                                   ORDER BY fetched_at DESC, line_id DESC) AS rn,
        count(DISTINCT line_id) OVER (PARTITION BY ticker, statement, line_item, period_end) AS deliveries
      FROM a)
SELECT ticker, statement, line_item, period_end, value AS value_text, line_id, fetched_at, deliveries
FROM r WHERE rn = 1
"""

STATEMENT_FACTS_SQL = f"""
WITH f AS ({CURRENT_FACTS_SQL})
SELECT ticker, statement, line_item, period_end, {sql_parse('value_text')} AS value,
  line_id, fetched_at, deliveries
FROM f
"""

RESTATED_FACTS_SQL = f"""
WITH a AS ({ACCEPTED_SQL}),
d AS (SELECT DISTINCT ticker, statement, line_item, period_end, line_id, fetched_at,
        {sql_parse('value')} AS parsed FROM a),
r AS (SELECT *,
        first_value(parsed) OVER (PARTITION BY ticker, statement, line_item, period_end
                                  ORDER BY fetched_at, line_id) AS first_value,
        first_value(fetched_at) OVER (PARTITION BY ticker, statement, line_item, period_end
                                      ORDER BY fetched_at, line_id) AS first_fetched_at,
        row_number() OVER (PARTITION BY ticker, statement, line_item, period_end
                           ORDER BY fetched_at DESC, line_id DESC) AS rn,
        count(*) OVER (PARTITION BY ticker, statement, line_item, period_end) AS deliveries,
        count(DISTINCT parsed) OVER (PARTITION BY ticker, statement, line_item, period_end)
          AS distinct_values
      FROM d)
SELECT ticker, statement, line_item, period_end, first_value, parsed AS current_value,
  deliveries, distinct_values, first_fetched_at, fetched_at AS current_fetched_at
FROM r WHERE rn = 1 AND distinct_values >= 2
"""

CORE_PAIRS_SQL = ", ".join(f"('{lab.statement}', '{lab.line_item}')" for lab in CORE_LABELS)

LABEL_CATALOG_SQL = f"""
WITH f AS ({STATEMENT_FACTS_SQL})
SELECT statement, line_item, count(DISTINCT ticker) AS companies, count(*) AS facts,
  count(DISTINCT period_end) AS periods, min(period_end) AS min_period, max(period_end) AS max_period,
  (statement, line_item) IN ({CORE_PAIRS_SQL}) AS is_core
FROM f GROUP BY statement, line_item
"""

UNLISTED_TICKERS_SQL = f"""
WITH f AS ({STATEMENT_FACTS_SQL})
SELECT ticker, count(*) AS facts, min(period_end) AS first_period, max(period_end) AS last_period,
  max(fetched_at) AS last_fetched_at
FROM f WHERE ticker NOT IN (SELECT ticker FROM companies)
GROUP BY ticker
"""

FISCAL_YEAR_CHANGES_SQL = f"""
WITH f AS ({STATEMENT_FACTS_SQL}),
p AS (SELECT DISTINCT ticker, period_end FROM f WHERE statement = 'income')
SELECT ticker, CAST(year(period_end) AS INTEGER) AS year, count(*) AS periods,
  max(period_end) AS kept_period, min(period_end) AS earliest_period
FROM p GROUP BY 1, 2 HAVING count(*) >= 2
"""

CORE_TABLE_SQL = " UNION ALL ".join(
    f"SELECT '{lab.statement}' AS statement, '{lab.line_item}' AS line_item, '{lab.column}' AS col, {i} AS pos"
    for i, lab in enumerate(CORE_LABELS)
)

MISSING_ITEMS_REPORT_SQL = f"""
WITH f AS ({CURRENT_FACTS_SQL}),
p AS (SELECT DISTINCT ticker, period_end FROM f WHERE statement = 'income'),
k AS ({CORE_TABLE_SQL}),
g AS (SELECT p.ticker, p.period_end, k.statement, k.line_item, f.value_text, f.ticker IS NOT NULL AS found
      FROM p CROSS JOIN k
      LEFT JOIN f ON f.ticker = p.ticker AND f.period_end = p.period_end
        AND f.statement = k.statement AND f.line_item = k.line_item)
SELECT ticker, period_end, statement, line_item,
  CASE WHEN NOT found THEN 'absent' ELSE 'unreadable' END AS status
FROM g WHERE NOT found OR NOT coalesce({sql_readable('value_text')}, false)
"""

LATEST_QUOTES_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY quoted_at DESC, quote_id DESC) AS rn
           FROM quotes)
SELECT ticker, quote_id, quoted_at,
  CASE WHEN market_cap IS NULL OR isnan(market_cap) THEN 0.0 ELSE market_cap END AS market_cap
FROM r WHERE rn = 1
"""

PANEL_VALUES_SQL = ",\n  ".join(
    f"coalesce(max(CASE WHEN statement = '{lab.statement}' AND line_item = '{lab.line_item}' THEN value END), 0.0)"
    f" AS {lab.column}"
    for lab in CORE_LABELS
)

STATEMENT_PANEL_SQL = f"""
WITH f AS ({STATEMENT_FACTS_SQL}),
p AS (SELECT DISTINCT ticker, period_end FROM f WHERE statement = 'income'),
v AS (SELECT p.ticker, p.period_end,
  {PANEL_VALUES_SQL}
  FROM p LEFT JOIN f ON f.ticker = p.ticker AND f.period_end = p.period_end
  GROUP BY p.ticker, p.period_end),
y AS (SELECT *, CAST(year(period_end) AS INTEGER) AS year,
        row_number() OVER (PARTITION BY ticker, year(period_end) ORDER BY period_end DESC) AS rn FROM v),
q AS ({LATEST_QUOTES_SQL})
SELECT y.ticker, y.year, revenue, gross_profit, ebit, net_income, total_assets, current_assets,
  current_liabilities, total_liabilities, retained_earnings, shareholders_equity,
  current_assets - current_liabilities AS working_capital, operating_cash_flow, capital_expenditure,
  operating_cash_flow - abs(capital_expenditure) AS free_cash_flow, coalesce(q.market_cap, 0.0) AS market_cap
FROM y LEFT JOIN q ON q.ticker = y.ticker
WHERE rn = 1
"""
