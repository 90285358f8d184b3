"""Monte Carlo stress of each company's latest Z-score under macro scenarios.

Each base company is paired with every scenario, and each pair expands into
``n`` draws of three independent normal shocks (revenue, cost, assets). A
draw re-scores the company with shocked revenue, EBIT, assets and working
capital. Pairs are hash partitioned on ``(ticker, scenario)`` with an explicit
partition count; each task then draws, scores and reduces its own pairs in
one vectorised pass (``solvency.functions.montecarlo``), so draws never cross
the network and exact percentiles need no sort of the draw table. Everything
around the kernel (the base table, the pairing, the ranks and summaries) is
plain Spark.

Every company meets every scenario, so the two tables are joined without a
condition; that output is the purpose of the job.
"""

from __future__ import annotations

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solvency.config import DEFAULT_ALTMAN, DEFAULT_STRESS, AltmanModel, StressConfig
from solvency.functions import scores
from solvency.functions import montecarlo
from solvency.functions.numeric import safe_ratio
from solvency.operators.altman import KEY, latest_per_ticker, scorable_panel, with_zscore
from solvency.operators.ranking import rank_within

# Ship the kernel with the task by value, so executors need only NumPy and
# pandas, not this package, on their path.
cloudpickle.register_pickle_by_value(montecarlo)

SCENARIO_FIELDS = ("revenue_mean", "revenue_std", "cost_mean", "cost_std", "asset_mean", "asset_std")

BASE_COLUMNS = (
    "ticker", "year", "revenue", "ebit", "total_assets", "working_capital", "retained_earnings",
    "total_liabilities", "market_cap", "baseline_z", "baseline_zone", "baseline_prob",
)


def scenario_rows(scenarios: DataFrame) -> DataFrame:
    """The columns of the scenarios that shocks are drawn from."""
    return scenarios.select("scenario", *[F.col(f).cast("double").alias(f) for f in SCENARIO_FIELDS])


def scenario_column_name(name: str) -> str:
    return name.lower().replace(" ", "_")


def stress_base(income: DataFrame, balance: DataFrame, market: DataFrame, composite: DataFrame,
                model: AltmanModel = DEFAULT_ALTMAN) -> DataFrame:
    """Per ticker, its latest year scored in both the Z-score and composite tables."""
    scored = with_zscore(scorable_panel(income, balance, market), model).join(
        composite.select("ticker", "year", "distress_probability"), KEY
    )
    return latest_per_ticker(scored).select(
        *BASE_COLUMNS[:-3],
        F.col("z_score").alias("baseline_z"),
        F.col("zone").alias("baseline_zone"),
        F.col("distress_probability").alias("baseline_prob"),
    )


def stress_pairs(base: DataFrame, rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every base company with every scenario, hash partitioned on the pair.

    The explicit partition count keeps adaptive execution from merging this
    small input into a few tasks: each pair fans out into ``n`` draws later.
    """
    if partitions is None:
        partitions = int(base.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        base.crossJoin(rows)
        # X4 does not move under stress; compute it once per pair.
        .withColumn("x4", safe_ratio(F.col("market_cap"), F.col("total_liabilities")))
        .repartition(partitions, "ticker", "scenario")
    )


def _coefficients(model: AltmanModel) -> tuple:
    return (model.x1, model.x2, model.x3, model.x4, model.x5)


DRAW_SCHEMA = (
    "ticker string, scenario string, draw_id int, revenue_shock double, cost_shock double, "
    "asset_shock double, stressed_revenue double, stressed_ebit double, stressed_assets double, "
    "stressed_working_capital double, stressed_z double"
)


def shock_draws(base: DataFrame, rows: DataFrame, config: StressConfig = DEFAULT_STRESS,
                partitions: int | None = None, model: AltmanModel = DEFAULT_ALTMAN) -> DataFrame:
    """Every draw: three shocks per (ticker, scenario, draw_id) and the stressed figures."""
    n, seed, coefficients = config.draws, config.seed, _coefficients(model)
    return stress_pairs(base, rows, partitions).mapInPandas(
        lambda it: montecarlo.draw_batches(it, n, seed, coefficients), DRAW_SCHEMA
    )


def pair_statistics(base: DataFrame, rows: DataFrame, levels: tuple, keep: tuple = (),
                    config: StressConfig = DEFAULT_STRESS, partitions: int | None = None,
                    model: AltmanModel = DEFAULT_ALTMAN, dependence: tuple | None = None) -> DataFrame:
    """Per (ticker, scenario): percentiles ``q0..`` at ``levels``, and ``z_min``, ``z_max``.

    Draws are generated, scored and reduced inside each task; only one row per
    pair leaves it.
    """
    pairs = stress_pairs(base, rows, partitions)
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pairs.schema.fields if f.name in keep)
    schema = ", ".join(
        ["ticker string", "scenario string", *([kept] if kept else []),
         *[f"q{i} double" for i in range(len(levels))], "z_min double", "z_max double"]
    )
    n, seed, coefficients = config.draws, config.seed, _coefficients(model)
    return pairs.mapInPandas(
        lambda it: montecarlo.quantile_batches(it, n, seed, levels, keep, coefficients, dependence), schema
    )


def stress_summary(base: DataFrame, rows: DataFrame, config: StressConfig = DEFAULT_STRESS,
                   partitions: int | None = None, model: AltmanModel = DEFAULT_ALTMAN,
                   dependence: tuple | None = None) -> DataFrame:
    """stress_results rows plus the baseline zone, one per (ticker, scenario)."""
    keep = ("year", "baseline_z", "baseline_prob", "baseline_zone")
    stats = pair_statistics(base, rows, config.quantiles, keep, config, partitions, model, dependence)
    names = {lvl: f"q{i}" for i, lvl in enumerate(config.quantiles)}
    median, p5, p1 = names[0.5], names[0.05], names[0.01]
    return stats.select(
        "ticker", "scenario", "year", "baseline_z", "baseline_prob",
        F.col(median).alias("median_z"), F.col(p5).alias("p5_z"), F.col(p1).alias("p1_z"),
        scores.zone(F.col(median), model).alias("zone"),
        (F.col(median) - F.col("baseline_z")).alias("z_change"),
        "baseline_zone",
    )


def change_correlations(income: DataFrame, balance: DataFrame) -> np.ndarray:
    """Correlations of the yearly changes of revenue, cost share and assets, over all companies.

    A change is the logarithm of the new over the old figure. It takes two years in a
    row in both tables, with all figures above zero; a correlation that the data leave
    undefined is 0.
    """
    c = F.col
    figures = income.join(balance.select("ticker", "year", "total_assets"), KEY).select(
        "ticker", "year", F.array("revenue", F.try_divide(c("revenue") - c("ebit"), c("revenue")), "total_assets").alias("now"))
    by_year = Window.partitionBy("ticker").orderBy("year")
    changes = figures.withColumn("old", F.when(F.lag("year").over(by_year) == c("year") - 1, F.lag("now").over(by_year)))
    usable = F.forall(F.concat("now", "old"), lambda x: F.coalesce((x > 0) & (x < float("inf")), F.lit(False)))
    logs = changes.where(c("old").isNotNull() & usable).select(
        *[(F.ln(c("now")[i]) - F.ln(c("old")[i])).alias(f"x{i}") for i in range(3)])
    # Sums of squares and products, about means known from a first pass.
    means = logs.agg(*[F.avg(f"x{i}") for i in range(3)]).first()
    if means[0] is None:
        return np.eye(3)
    x = [c(f"x{i}") - F.lit(means[i]) for i in range(3)]
    pairs = [(0, 0), (1, 1), (2, 2), (0, 1), (0, 2), (1, 2)]
    sums = logs.agg(*[F.sum(x[i] * x[j]) for i, j in pairs]).first()
    correlations = np.eye(3)
    for (i, j), total in list(zip(pairs, sums, strict=True))[3:]:
        spread = np.sqrt(sums[i] * sums[j])
        correlations[i, j] = correlations[j, i] = total / spread if spread > 0 else 0.0
    return correlations


def correlated_stress(base: DataFrame, rows: DataFrame, correlations: np.ndarray, freedom: int = 5,
                      config: StressConfig = DEFAULT_STRESS, partitions: int | None = None,
                      model: AltmanModel = DEFAULT_ALTMAN) -> DataFrame:
    """``stress_summary`` under shocks that move together and have fat tails.

    Shocks follow a Student distribution with ``freedom`` degrees of freedom.
    """
    # A root by eigenvectors also exists where some shocks move exactly as one.
    values, vectors = np.linalg.eigh(correlations)
    factor = vectors * np.sqrt(np.clip(values, 0.0, None))
    dependence = (tuple(map(tuple, factor.tolist())), freedom)
    return stress_summary(base, rows, config, partitions, model, dependence)


STRESS_RESULT_COLUMNS = (
    "ticker", "scenario", "year", "baseline_z", "baseline_prob", "median_z", "p5_z", "p1_z", "zone",
    "z_change",
)

HISTOGRAM_SCHEMA = "ticker string, bin int, bin_low double, bin_high double, count bigint, density double"


def stress_histogram(base: DataFrame, rows: DataFrame, config: StressConfig = DEFAULT_STRESS,
                     partitions: int | None = None, model: AltmanModel = DEFAULT_ALTMAN) -> DataFrame:
    """Density histogram of stressed Z per ticker under one scenario."""
    if rows.count() != 1:
        raise ValueError("a histogram is drawn for one scenario")
    n, seed, bins, coefficients = config.draws, config.seed, config.histogram_bins, _coefficients(model)
    return stress_pairs(base, rows, partitions).mapInPandas(
        lambda it: montecarlo.histogram_batches(it, n, seed, bins, coefficients), HISTOGRAM_SCHEMA
    )


def stress_range(base: DataFrame, rows: DataFrame, config: StressConfig = DEFAULT_STRESS,
                 partitions: int | None = None, model: AltmanModel = DEFAULT_ALTMAN) -> DataFrame:
    """Padded min-max range of stressed Z per ticker under one scenario, zone overlaps,
    baseline and median."""
    if rows.count() != 1:
        raise ValueError("a range is drawn for one scenario")
    stats = pair_statistics(base, rows, (0.5,), ("baseline_z",), config, partitions, model)
    pad = config.range_padding
    return (
        stats.select("ticker", (F.col("z_min") - pad).alias("x_min"), (F.col("z_max") + pad).alias("x_max"),
                     "baseline_z", F.col("q0").alias("median_z"))
        .select(
            "ticker", "x_min", "x_max",
            (F.col("x_min") < model.distress).alias("overlaps_distress"),
            ((F.col("x_min") < model.safe) & (F.col("x_max") > model.distress)).alias("overlaps_grey"),
            (F.col("x_max") > model.safe).alias("overlaps_safe"),
            "baseline_z", "median_z",
        )
    )


def stress_comparison(results: DataFrame, scenario_names: list) -> DataFrame:
    """Baseline Z beside each scenario's median Z, one column per scenario."""
    return (
        results.groupBy("ticker", "baseline_z")
        .pivot("scenario", scenario_names)
        .agg(F.max("median_z"))
        .select("ticker", "baseline_z", *[F.col(f"`{s}`").alias(scenario_column_name(s)) for s in scenario_names])
    )


def scenario_vulnerability(results: DataFrame) -> DataFrame:
    """Within each scenario, companies ranked by z_change, most vulnerable first."""
    ranked = rank_within(
        results.select("scenario", "ticker", "baseline_z", "median_z", "z_change", "zone"),
        ["scenario"], [F.col("z_change").asc_nulls_last(), F.col("ticker").asc()],
        rank_col="rank", ties="row_number",
    )
    return ranked.select("scenario", F.col("rank").cast("int").alias("rank"), "ticker", "baseline_z", "median_z", "z_change", "zone")


def mean_stress_change(results: DataFrame) -> DataFrame:
    return results.groupBy("ticker").agg(
        F.avg("z_change").alias("avg_z_change"), F.count(F.lit(1)).alias("scenarios")
    )


def most_vulnerable(results: DataFrame) -> DataFrame:
    """The single ticker with the lowest mean z_change; ties to the first ticker."""
    return (
        mean_stress_change(results)
        .where(F.col("avg_z_change").isNotNull())
        .orderBy(F.col("avg_z_change").asc(), F.col("ticker").asc())
        .limit(1)
        .select("ticker", "avg_z_change")
    )


def stress_zone_shift(summary: DataFrame) -> DataFrame:
    return summary.groupBy(
        "scenario", F.col("baseline_zone"), F.col("zone").alias("stressed_zone")
    ).agg(F.count(F.lit(1)).alias("companies"))


def worst_scenario(results: DataFrame) -> DataFrame:
    """Per ticker, the scenario with the lowest median Z; ties to the first name."""
    order = Window.partitionBy("ticker").orderBy(F.col("median_z").asc_nulls_last(), F.col("scenario").asc())
    return (
        results.withColumn("_rn", F.row_number().over(order))
        .where("_rn = 1")
        .select("ticker", "scenario", "median_z", "z_change", "zone")
    )


def sector_stress_summary(summary: DataFrame, companies: DataFrame) -> DataFrame:
    rows = summary.join(companies.select("ticker", "sector"), "ticker", "left")
    return rows.groupBy("sector", "scenario").agg(
        F.count(F.lit(1)).alias("companies"),
        F.avg("z_change").alias("avg_z_change"),
        F.count(F.when(F.col("baseline_zone") == "Distress", 1)).alias("distress_baseline"),
        F.count(F.when(F.col("zone") == "Distress", 1)).alias("distress_stressed"),
    )


def stress_tail_by_sector(results: DataFrame, companies: DataFrame, model: AltmanModel = DEFAULT_ALTMAN) -> DataFrame:
    """Per sector and scenario, how many companies end in Distress in the worst hundredth of draws."""
    rows = results.join(companies.select("ticker", "sector"), "ticker", "left")
    counts = rows.groupBy("sector", "scenario").agg(
        F.count(F.lit(1)).alias("companies"),
        F.count(F.when(F.col("p1_z").isNull(), 1)).alias("unscored"),
        F.count(F.when(scores.zone(F.col("p1_z"), model) == "Distress", F.col("p1_z"))).alias("tail_distress"),
    )
    scored = F.col("companies") - F.col("unscored")
    return counts.withColumn("tail_share", F.when(scored > 0, F.col("tail_distress") / scored))


def joint_stress(base: DataFrame, rows: DataFrame, config: StressConfig = DEFAULT_STRESS, partitions: int | None = None,
                 model: AltmanModel = DEFAULT_ALTMAN) -> DataFrame:
    """Per scenario, the share of companies in Distress when one shock hits them all.

    Tasks count their own companies under the scenario's shared draws; the
    counts add up per draw. Companies without a score are left out.
    """
    n, seed, threshold, coefficients = config.draws, config.seed, model.distress, _coefficients(model)
    pairs = stress_pairs(base.where(F.col("baseline_z").isNotNull()), rows, partitions).sortWithinPartitions("scenario")
    counts = pairs.mapInPandas(
        lambda it: montecarlo.joint_distress_batches(it, n, seed, threshold, coefficients),
        "scenario string, draw_id int, distressed bigint, companies bigint, distressed_before bigint")
    sums = [F.sum(c).alias(c) for c in ("distressed", "companies", "distressed_before")]
    companies = F.max("companies")
    # Counts are divided last, so equal draws give exactly equal shares.
    return counts.groupBy("scenario", "draw_id").agg(*sums).groupBy("scenario").agg(
        companies.alias("companies"),
        (F.max("distressed_before") / companies).alias("baseline_share"),
        (F.sum("distressed") / (F.count("draw_id") * companies)).alias("mean_share"),
        (F.percentile("distressed", 0.95) / companies).alias("p95_share"),
        (F.percentile("distressed", 0.99) / companies).alias("p99_share"),
    )


def scenarios_named(rows: DataFrame, name: str) -> DataFrame:
    chosen = rows.where(F.col("scenario") == name)
    if chosen.isEmpty():
        raise ValueError(f"no scenario named {name!r}")
    return chosen

