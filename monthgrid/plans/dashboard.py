"""The dashboard's questions, institution-wide and per site, region and year.

Each job reads the stored observation table (see ``plans.archive``) and the
small configuration tables, and returns a DataFrame.  ``years`` selects the
years that count; whole partitions of the others are skipped.  Without any,
all years count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthgrid.functions import format_count, format_decimal
from monthgrid.operators import funnels as FU
from monthgrid.operators import metrics as M
from monthgrid.operators import seasonal as SE
from monthgrid.operators import stats as ST
from monthgrid.operators import summary as SU
from monthgrid.operators.summary import BASELINE_CODE, HEATMAP_CODE, HOUSE_MOVEMENT_CODES, VOCATIONAL_CODES
from monthgrid.plans import over_observations
from monthgrid.plans.archive import ARCHIVE_INPUTS, observation_table
from monthgrid.sources.store import stored_table
from monthgrid.sources.tables import Tables, table_path


def _obs(spark: SparkSession, tables_dir: str, years: Sequence[int] = ()) -> DataFrame:
    return M.filter_years(observation_table(spark, tables_dir), years)


# ---------------------------------------------------------------- header


def kpi_scorecard(spark: SparkSession, tables_dir: str, years: Sequence[int] = ()) -> DataFrame:
    """Totals of individual care, family care and job placements; mean residents."""
    return M.kpi_scorecard(_obs(spark, tables_dir, years=years))


def site_kpi_scorecard(spark: SparkSession, tables_dir: str, years: Sequence[int] = ()) -> DataFrame:
    """The header KPIs per site and year."""
    return M.kpi_scorecard(_obs(spark, tables_dir, years=years), by=("site_id", "year"))


def format_kpi_report(spark: SparkSession, tables_dir: str, years: Sequence[int] = ()) -> DataFrame:
    """Header KPIs as display text: counts truncated with '.' thousands, mean to one decimal."""
    k = kpi_scorecard(spark, tables_dir, years=years)
    rows = [
        F.struct(F.lit(c).alias("kpi"), F.col(c).alias("value"), format_count(F.col(c)).alias("text"))
        for c in M.KPI_TOTALS
    ] + [
        F.struct(F.lit(f"{c}_mean").alias("kpi"), F.col(f"{c}_mean").alias("value"),
                 format_decimal(F.col(f"{c}_mean"), 1).alias("text"))
        for c in M.KPI_MEANS
    ]
    return k.select(F.inline(F.array(*rows)))


def indicator_total(spark: SparkSession, tables_dir: str, years: Sequence[int] = ()) -> DataFrame:
    return M.indicator_totals(_obs(spark, tables_dir, years=years))


def indicator_mean(spark: SparkSession, tables_dir: str, years: Sequence[int] = ()) -> DataFrame:
    return M.indicator_means(_obs(spark, tables_dir, years=years))


def indicator_time_series(spark: SparkSession, tables_dir: str, code: str = HEATMAP_CODE, years: Sequence[int] = ()) -> DataFrame:
    """Every observation of one indicator in date order, NULLs and duplicates kept."""
    obs = _obs(spark, tables_dir, years=years).where(F.col("indicator") == code)
    return obs.select("period", "site_id", "source", "value").orderBy("period", "site_id", "source")


# ------------------------------------------------------- question 1: volume


def volume_by_area_year(spark: SparkSession, tables_dir: str, years: Sequence[int] = ()) -> DataFrame:
    """Flagship: flow volume per area and year."""
    return M.volume_by_area(_obs(spark, tables_dir, years=years), by=("year",)).select("area", "year", "volume")


def volume_by_site_area_year(spark: SparkSession, tables_dir: str, years: Sequence[int] = ()) -> DataFrame:
    return M.volume_by_area(_obs(spark, tables_dir, years=years), by=("site_id", "year")).select(
        "site_id", "area", "year", "volume"
    )


def area_share(spark: SparkSession, tables_dir: str, years: Sequence[int] = ()) -> DataFrame:
    return M.area_share(_obs(spark, tables_dir, years=years))


def area_share_by_region(spark: SparkSession, tables_dir: str, years: Sequence[int] = ()) -> DataFrame:
    per_site = M.flows(_obs(spark, tables_dir, years=years)).groupBy("site_id", "area", "kind").agg(F.sum("value").alias("value"))
    sites = Tables(spark, tables_dir).sites.select("site_id", "region")
    return M.area_share(per_site.join(sites, "site_id", "left"), by=("region",)).select(
        "region", "area", "volume", "share_pct"
    )


def region_volume_rollup(spark: SparkSession, tables_dir: str, years: Sequence[int] = ()) -> DataFrame:
    return M.region_rollup(_obs(spark, tables_dir, years=years), Tables(spark, tables_dir).sites)


def top_flow_indicators(spark: SparkSession, tables_dir: str, years: Sequence[int] = ()) -> DataFrame:
    return M.top_indicators(_obs(spark, tables_dir, years=years), k=10)


def year_over_year_area_change(spark: SparkSession, tables_dir: str, years: Sequence[int] = ()) -> DataFrame:
    return M.year_over_year(volume_by_area_year(spark, tables_dir, years=years))


def rolling_twelve_month_volume(spark: SparkSession, tables_dir: str, years: Sequence[int] = ()) -> DataFrame:
    return M.rolling_twelve_months(M.flows(_obs(spark, tables_dir, years=years)))


# -------------------------------------------------- question 2: correlation


def indicator_matrix(spark: SparkSession, tables_dir: str, years: Sequence[int] = ()) -> DataFrame:
    return ST.indicator_matrix(_obs(spark, tables_dir, years=years))


def correlation_matrix(spark: SparkSession, tables_dir: str, years: Sequence[int] = ()) -> DataFrame:
    return ST.correlation_matrix(indicator_matrix(spark, tables_dir, years=years))


def site_correlation_matrix(spark: SparkSession, tables_dir: str, years: Sequence[int] = ()) -> DataFrame:
    obs = _obs(spark, tables_dir, years=years)
    matrix = ST.indicator_matrix(obs, by=("site_id",))
    return ST.correlation_matrix(matrix, by=("site_id",), groups=obs.select("site_id"))


def lag_correlation(spark: SparkSession, tables_dir: str, years: Sequence[int] = (), max_lag: int = 12) -> DataFrame:
    """Whether one indicator follows another some months later, and after how many."""
    return ST.lag_correlation(_obs(spark, tables_dir, years=years), max_lag=max_lag)


def mental_health_trendline(spark: SparkSession, tables_dir: str, years: Sequence[int] = ()) -> DataFrame:
    return ST.trendline(indicator_matrix(spark, tables_dir, years=years))


def seasonal_baseline(spark: SparkSession, tables_dir: str, years: Sequence[int] = ()) -> DataFrame:
    t = Tables(spark, tables_dir)
    return SE.seasonal_baseline(_obs(spark, tables_dir, years=years), BASELINE_CODE, t.month_marks)


# --------------------------------------------- questions 3 and 4: funnels


def conversion_funnels(spark: SparkSession, tables_dir: str, years: Sequence[int] = ()) -> DataFrame:
    stages = FU.load_stages(Tables(spark, tables_dir).funnel_stages, FU.CONVERSION_FUNNELS)
    return FU.funnel(_obs(spark, tables_dir, years=years), stages)


def bottleneck_funnel(spark: SparkSession, tables_dir: str, years: Sequence[int] = ()) -> DataFrame:
    stages = FU.load_stages(Tables(spark, tables_dir).funnel_stages, FU.BOTTLENECK_FUNNELS)
    return FU.funnel(_obs(spark, tables_dir, years=years), stages)


def site_conversion_funnels(spark: SparkSession, tables_dir: str, years: Sequence[int] = ()) -> DataFrame:
    stages = FU.load_stages(Tables(spark, tables_dir).funnel_stages, FU.CONVERSION_FUNNELS)
    return FU.funnel(_obs(spark, tables_dir, years=years), stages, by=("site_id",))


def site_bottleneck_funnel(spark: SparkSession, tables_dir: str, years: Sequence[int] = ()) -> DataFrame:
    stages = FU.load_stages(Tables(spark, tables_dir).funnel_stages, FU.BOTTLENECK_FUNNELS)
    out = FU.funnel(_obs(spark, tables_dir, years=years), stages, by=("site_id", "year"))
    return out.select("site_id", "year", "stage_no", "stage", "value", "pct_initial")


def vocational_annual_totals(spark: SparkSession, tables_dir: str, years: Sequence[int] = ()) -> DataFrame:
    return M.annual_totals(_obs(spark, tables_dir, years=years), VOCATIONAL_CODES)


def house_movement_totals(spark: SparkSession, tables_dir: str, years: Sequence[int] = ()) -> DataFrame:
    return M.annual_totals(_obs(spark, tables_dir, years=years), HOUSE_MOVEMENT_CODES)


def education_stock_pairs(spark: SparkSession, tables_dir: str, years: Sequence[int] = ()) -> DataFrame:
    return M.stock_pairs(_obs(spark, tables_dir, years=years), Tables(spark, tables_dir).catalog)


def stock_level_by_site_month(spark: SparkSession, tables_dir: str, years: Sequence[int] = ()) -> DataFrame:
    return M.stock_levels(_obs(spark, tables_dir, years=years))


def latest_stock(spark: SparkSession, tables_dir: str, years: Sequence[int] = ()) -> DataFrame:
    return M.latest_stock(_obs(spark, tables_dir, years=years))


# ------------------------------------------------- question 5: seasonality


def month_year_matrix(spark: SparkSession, tables_dir: str, years: Sequence[int] = ()) -> DataFrame:
    return SE.month_year_matrix(_obs(spark, tables_dir, years=years), HEATMAP_CODE)


def seasonal_profile(spark: SparkSession, tables_dir: str, years: Sequence[int] = ()) -> DataFrame:
    return SE.monthly_profile(_obs(spark, tables_dir, years=years), by=("indicator",))


def seasonal_profile_by_region(spark: SparkSession, tables_dir: str, years: Sequence[int] = ()) -> DataFrame:
    """Mean of each indicator per calendar month and region; values are added up by site before the regions are joined."""
    totals = _obs(spark, tables_dir, years=years).groupBy("site_id", "indicator", "month").agg(
        F.sum("value").alias("total"), F.count("value").alias("n")
    )
    regions = Tables(spark, tables_dir).sites.select("site_id", "region")
    return SE.profile_of_totals(totals.join(regions, "site_id", "left"), ["region", "indicator"]).select(
        "region", "indicator", "month", "mean", "n_values"
    )


def detect_seasonal_peaks(spark: SparkSession, tables_dir: str, years: Sequence[int] = ()) -> DataFrame:
    return SE.seasonal_peaks(_obs(spark, tables_dir, years=years))


def volatility_by_indicator(spark: SparkSession, tables_dir: str, years: Sequence[int] = ()) -> DataFrame:
    return ST.volatility(_obs(spark, tables_dir, years=years))


def top_volatile_indicators(spark: SparkSession, tables_dir: str, years: Sequence[int] = ()) -> DataFrame:
    return ST.top_volatile(ST.volatility(_obs(spark, tables_dir, years=years)), k=12)


def lagged_series(spark: SparkSession, tables_dir: str, years: Sequence[int] = ()) -> DataFrame:
    return SE.lagged_series(_obs(spark, tables_dir, years=years), months=1)


def approx_value_quantiles(spark: SparkSession, tables_dir: str, years: Sequence[int] = ()) -> DataFrame:
    return ST.value_quantiles(_obs(spark, tables_dir, years=years))


# ---------------------------------------------------------- all at once


def monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored: the sums of all observations, by indicator and month."""
    inputs = [table_path(tables_dir, name) for name in ARCHIVE_INPUTS]
    return stored_table(spark, "monthly_summary", inputs, lambda: SU.monthly_sums(observation_table(spark, tables_dir)))


def dashboard_for_years(spark: SparkSession, tables_dir: str, years: Sequence[int] = (2023, 2024)) -> DataFrame:
    """Every figure of the dashboard for the selected years, one row per value, from the monthly summary.

    See ``summary.dashboard_figures``.
    """
    t = Tables(spark, tables_dir)
    sums = M.filter_years(monthly_summary(spark, tables_dir), years)
    return SU.dashboard_figures(sums, SU.Config(t.catalog, t.funnel_stages, t.month_marks))


# ------------------------------------------------- DuckDB cross-check SQL
# Each constant states in DuckDB SQL what the job of the same name returns.

_CORR = ", ".join(f"'{c}'" for c in ST.CORRELATION_CODES)
_CORR_PIVOT = ", ".join(f"avg(value) FILTER (WHERE indicator = '{c}') AS {c}" for c in ST.CORRELATION_CODES)
_PAIRS = ", ".join(f"('{x}', '{y}')" for x in ST.CORRELATION_CODES for y in ST.CORRELATION_CODES)


def _duck_above(w: str) -> str:
    d = "TRY_CAST(mean AS DECIMAL(28,10))"
    return (
        f"CASE WHEN mean IS NULL OR avg(mean) OVER ({w}) IS NULL THEN NULL "
        f"WHEN count({d}) OVER ({w}) = count(mean) OVER ({w}) "
        f"THEN {d} * count(mean) OVER ({w}) > sum({d}) OVER ({w}) "
        f"ELSE mean > avg(mean) OVER ({w}) END"
    )


def _duck_r(sxy: str, sxx: str, syy: str) -> str:
    r = f"{sxy} / nullif(sqrt({sxx} * {syy}), 0)"
    return f"CASE WHEN NOT isnan({r}) THEN least(greatest({r}, -1), 1) END"


KPI_SCORECARD_SQL = over_observations("""
SELECT sum(value) FILTER (WHERE indicator = 'care_individual') AS care_individual,
       sum(value) FILTER (WHERE indicator = 'care_family') AS care_family,
       sum(value) FILTER (WHERE indicator = 'voc_job_placed') AS voc_job_placed,
       avg(value) FILTER (WHERE indicator = 'res_current') AS res_current_mean
FROM obs
""")
SITE_KPI_SCORECARD_SQL = over_observations("""
SELECT site_id, year, sum(value) FILTER (WHERE indicator = 'care_individual') AS care_individual,
       sum(value) FILTER (WHERE indicator = 'care_family') AS care_family,
       sum(value) FILTER (WHERE indicator = 'voc_job_placed') AS voc_job_placed,
       avg(value) FILTER (WHERE indicator = 'res_current') AS res_current_mean
FROM obs GROUP BY site_id, year
""")
INDICATOR_TOTAL_SQL = over_observations(
    "SELECT indicator, sum(value) AS total, count(value) AS n_filled FROM obs GROUP BY indicator"
)
INDICATOR_MEAN_SQL = over_observations("SELECT indicator, avg(value) AS mean FROM obs GROUP BY indicator")
INDICATOR_TIME_SERIES_SQL = over_observations(
    "SELECT period, site_id, source, value FROM obs WHERE indicator = 'care_individual' "
    "ORDER BY period, site_id, source"
)
VOLUME_BY_AREA_YEAR_SQL = over_observations(
    "SELECT area, year, sum(value) AS volume FROM obs WHERE kind = 'flow' GROUP BY area, year"
)
VOLUME_BY_SITE_AREA_YEAR_SQL = over_observations(
    "SELECT site_id, area, year, sum(value) AS volume FROM obs WHERE kind = 'flow' GROUP BY site_id, area, year"
)
AREA_SHARE_SQL = over_observations("""
SELECT area, volume, 100 * volume / nullif(sum(volume) OVER (), 0) AS share_pct
FROM (SELECT area, sum(value) AS volume FROM obs WHERE kind = 'flow' GROUP BY area)
""")
AREA_SHARE_BY_REGION_SQL = over_observations("""
SELECT region, area, volume, 100 * volume / nullif(sum(volume) OVER (PARTITION BY region), 0) AS share_pct
FROM (SELECT s.region, o.area, sum(o.value) AS volume FROM obs o LEFT JOIN sites s ON s.site_id = o.site_id
      WHERE o.kind = 'flow' GROUP BY s.region, o.area)
""")
REGION_VOLUME_ROLLUP_SQL = over_observations("""
SELECT CASE grouping(s.region, o.site_id) WHEN 0 THEN 'site' WHEN 1 THEN 'region' ELSE 'all' END AS level,
       s.region, o.site_id, o.year, sum(o.value) AS volume
FROM obs o LEFT JOIN sites s ON s.site_id = o.site_id WHERE o.kind = 'flow'
GROUP BY GROUPING SETS ((s.region, o.site_id, o.year), (s.region, o.year), (o.year))
""")
TOP_FLOW_INDICATORS_SQL = over_observations("""
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY total DESC NULLS LAST, indicator))::INT AS rank, indicator, name, total
  FROM (SELECT indicator, name, sum(value) AS total FROM obs WHERE kind = 'flow' GROUP BY indicator, name))
WHERE rank <= 10
""")
YEAR_OVER_YEAR_AREA_CHANGE_SQL = over_observations("""
SELECT v.area, v.year, v.volume, p.volume AS prev_volume,
       100 * (v.volume - p.volume) / nullif(p.volume, 0) AS change_pct
FROM (SELECT area, year, sum(value) AS volume FROM obs WHERE kind = 'flow' GROUP BY area, year) v
LEFT JOIN (SELECT area, year, sum(value) AS volume FROM obs WHERE kind = 'flow' GROUP BY area, year) p
  ON p.area = v.area AND p.year = v.year - 1
""")
ROLLING_TWELVE_MONTH_VOLUME_SQL = over_observations("""
SELECT site_id, indicator, period,
       sum(s) OVER w AS total_12m, count(*) FILTER (WHERE f) OVER w AS n_months
FROM (SELECT site_id, indicator, period, sum(value) AS s, count(value) > 0 AS f
      FROM obs WHERE kind = 'flow' GROUP BY site_id, indicator, period)
WINDOW w AS (PARTITION BY site_id, indicator ORDER BY year(period) * 12 + month(period)
             RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)
""")
INDICATOR_MATRIX_SQL = over_observations(f"""
SELECT year, month, {_CORR_PIVOT} FROM obs
WHERE indicator IN ({_CORR}) AND value IS NOT NULL GROUP BY year, month
""")
CORRELATION_MATRIX_SQL = over_observations(f"""
WITH m AS (SELECT year, month, indicator, avg(value) AS v FROM obs
           WHERE indicator IN ({_CORR}) AND value IS NOT NULL GROUP BY year, month, indicator),
p AS (SELECT * FROM (VALUES {_PAIRS}) t(x, y))
SELECT p.x, p.y, count(b.v) AS n,
       CASE WHEN count(b.v) >= 2 THEN {_duck_r('regr_sxy(b.v, a.v)', 'regr_sxx(b.v, a.v)', 'regr_syy(b.v, a.v)')}
       END AS r
FROM p LEFT JOIN m a ON a.indicator = p.x LEFT JOIN m b ON b.indicator = p.y AND b.year = a.year
     AND b.month = a.month
GROUP BY p.x, p.y
""")
SITE_CORRELATION_MATRIX_SQL = over_observations(f"""
WITH m AS (SELECT site_id, year, month, indicator, avg(value) AS v FROM obs
           WHERE indicator IN ({_CORR}) AND value IS NOT NULL GROUP BY site_id, year, month, indicator),
p AS (SELECT s.site_id, t.x, t.y FROM (SELECT DISTINCT site_id FROM obs) s, (VALUES {_PAIRS}) t(x, y))
SELECT p.site_id, p.x, p.y, count(b.v) AS n,
       CASE WHEN count(b.v) >= 2 THEN {_duck_r('regr_sxy(b.v, a.v)', 'regr_sxx(b.v, a.v)', 'regr_syy(b.v, a.v)')}
       END AS r
FROM p LEFT JOIN m a ON a.site_id = p.site_id AND a.indicator = p.x
     LEFT JOIN m b ON b.site_id = p.site_id AND b.indicator = p.y AND b.year = a.year AND b.month = a.month
GROUP BY p.site_id, p.x, p.y
""")
LAG_CORRELATION_SQL = over_observations(f"""
WITH m AS (SELECT year * 12 + month AS at, indicator, avg(value) AS v FROM obs
           WHERE indicator IN ({_CORR}) AND isfinite(value) GROUP BY ALL),
p AS (SELECT x, y, range::INT AS lag FROM (VALUES {_PAIRS}) t(x, y), range(0, 13) WHERE x <> y),
c AS (SELECT p.x, p.y, p.lag, count(b.v) AS n,
             CASE WHEN count(b.v) >= 2 THEN {_duck_r('regr_sxy(b.v, a.v)', 'regr_sxx(b.v, a.v)', 'regr_syy(b.v, a.v)')} END AS r
      FROM p LEFT JOIN m a ON a.indicator = p.x LEFT JOIN m b ON b.indicator = p.y AND b.at = a.at + p.lag
      GROUP BY ALL)
SELECT *, r IS NOT NULL AND row_number() OVER (PARTITION BY x, y ORDER BY round(r, 9) DESC NULLS LAST, lag) = 1 AS is_best
FROM c
""")
MENTAL_HEALTH_TRENDLINE_SQL = over_observations(f"""
WITH m AS (SELECT year, month, {_CORR_PIVOT} FROM obs
           WHERE indicator IN ({_CORR}) AND value IS NOT NULL GROUP BY year, month),
p AS (SELECT care_individual AS x, hlt_mental AS y FROM m WHERE isfinite(care_individual) AND isfinite(hlt_mental)),
g AS (SELECT count(*) AS n, regr_sxy(y, x) AS sxy, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy,
             avg(x) AS mx, avg(y) AS my, min(x) AS x_min, max(x) AS x_max FROM p),
l AS (SELECT *, CASE WHEN n >= 2 THEN sxy / nullif(sxx, 0) END AS slope FROM g)
SELECT n, slope, my - slope * mx AS intercept,
       CASE WHEN n >= 2 THEN {_duck_r('sxy', 'sxx', 'syy')} END AS r,
       CASE WHEN n >= 2 THEN x_min END AS x_min, CASE WHEN n >= 2 THEN x_max END AS x_max,
       my - slope * mx + slope * x_min AS y_at_min, my - slope * mx + slope * x_max AS y_at_max
FROM l
""")
SEASONAL_BASELINE_SQL = over_observations(f"""
SELECT month, mean, avg(mean) OVER () AS baseline, occasion, occasion IS NOT NULL AS is_marked,
       {_duck_above("")} AS above_baseline
FROM (SELECT range::INT AS month FROM range(1, 13)) m
LEFT JOIN (SELECT month, avg(value) AS mean FROM obs WHERE indicator = 'hlt_mental' GROUP BY month) p USING (month)
LEFT JOIN month_marks k USING (month)
""")


def _funnel_sql(funnels: str, keys: str) -> str:
    by = f"{keys}, " if keys else ""
    groups = f"(SELECT DISTINCT {keys} FROM obs)" if keys else "(SELECT 1 AS _one)"
    join_keys = " AND ".join(f"t.{k.strip()} = g.{k.strip()}" for k in keys.split(",")) if keys else "true"
    return over_observations(f"""
WITH st AS (SELECT DISTINCT funnel, stage_no, stage, indicator FROM funnel_stages WHERE funnel IN ({funnels})),
tot AS (SELECT {by}indicator, sum(value) AS total FROM obs GROUP BY {by}indicator),
g AS {groups},
sv AS (
  SELECT {', '.join('g.' + k.strip() for k in keys.split(',')) + ', ' if keys else ''}st.funnel, st.stage_no, st.stage,
         CASE WHEN count(t.total) = count(*) THEN sum(t.total) END AS value
  FROM g CROSS JOIN st LEFT JOIN tot t ON t.indicator = st.indicator AND {join_keys}
  GROUP BY ALL)
SELECT {', '.join(k.strip() for k in keys.split(',')) + ', ' if keys else ''}funnel, stage_no, stage, value,
       100 * value / nullif(max(value) FILTER (WHERE stage_no = 1) OVER (PARTITION BY {by}funnel), 0)
         AS pct_initial
FROM sv
""")


CONVERSION_FUNNELS_SQL = _funnel_sql("'vagas', 'cursos'", "")
BOTTLENECK_FUNNEL_SQL = _funnel_sql("'gargalo'", "")
SITE_CONVERSION_FUNNELS_SQL = _funnel_sql("'vagas', 'cursos'", "site_id")
SITE_BOTTLENECK_FUNNEL_SQL = (
    "SELECT site_id, year, stage_no, stage, value, pct_initial FROM ("
    + _funnel_sql("'gargalo'", "site_id, year") + ")"
)
VOCATIONAL_ANNUAL_TOTALS_SQL = over_observations("""
SELECT year, name, sum(value) AS total FROM obs
WHERE indicator IN ('voc_course_referred', 'voc_course_placed', 'voc_job_referred', 'voc_job_placed')
GROUP BY year, name
""")
HOUSE_MOVEMENT_TOTALS_SQL = over_observations("""
SELECT year, name, sum(value) AS total FROM obs
WHERE indicator IN ('house_admissions', 'house_runaways', 'house_exits') GROUP BY year, name
""")
EDUCATION_STOCK_PAIRS_SQL = over_observations("""
SELECT c.level, c.status, c.indicator, m.mean FROM catalog c
LEFT JOIN (SELECT indicator, avg(value) AS mean FROM obs GROUP BY indicator) m ON m.indicator = c.indicator
WHERE c.level IS NOT NULL
""")
STOCK_LEVEL_BY_SITE_MONTH_SQL = over_observations("""
SELECT site_id, indicator, period, avg(value) AS level, count(*) AS n_reports FROM obs
WHERE kind = 'stock' GROUP BY site_id, indicator, period
""")
LATEST_STOCK_SQL = over_observations("""
SELECT indicator, max(period) AS period, arg_max(v, period) AS value FROM (
  SELECT indicator, period, avg(value) AS v FROM obs WHERE kind = 'stock' AND value IS NOT NULL
  GROUP BY indicator, period) GROUP BY indicator
""")
MONTH_YEAR_MATRIX_SQL = over_observations("""
SELECT m.month, y.year, p.mean
FROM (SELECT DISTINCT year FROM obs WHERE indicator = 'care_individual' AND value IS NOT NULL) y
CROSS JOIN (SELECT range::INT AS month FROM range(1, 13)) m
LEFT JOIN (SELECT year, month, avg(value) AS mean FROM obs WHERE indicator = 'care_individual'
           GROUP BY year, month) p ON p.year = y.year AND p.month = m.month
""")
SEASONAL_PROFILE_SQL = over_observations("""
SELECT i.indicator, m.month, p.mean, coalesce(p.n_values, 0) AS n_values
FROM (SELECT DISTINCT indicator FROM obs) i CROSS JOIN (SELECT range::INT AS month FROM range(1, 13)) m
LEFT JOIN (SELECT indicator, month, avg(value) AS mean, count(value) AS n_values FROM obs
           GROUP BY indicator, month) p ON p.indicator = i.indicator AND p.month = m.month
""")
SEASONAL_PROFILE_BY_REGION_SQL = over_observations("""
WITH o AS (SELECT s.region, obs.* FROM obs LEFT JOIN sites s ON s.site_id = obs.site_id)
SELECT i.region, i.indicator, m.month, p.mean, coalesce(p.n_values, 0) AS n_values
FROM (SELECT DISTINCT region, indicator FROM o) i CROSS JOIN (SELECT range::INT AS month FROM range(1, 13)) m
LEFT JOIN (SELECT region, indicator, month, avg(value) AS mean, count(value) AS n_values FROM o
           GROUP BY region, indicator, month) p
  ON p.region IS NOT DISTINCT FROM i.region AND p.indicator = i.indicator AND p.month = m.month
""")
DETECT_SEASONAL_PEAKS_SQL = over_observations(f"""
WITH f AS (SELECT * FROM obs WHERE kind = 'flow'),
prof AS (
  SELECT i.site_id, i.indicator, m.month, p.mean
  FROM (SELECT DISTINCT site_id, indicator FROM f) i CROSS JOIN (SELECT range::INT AS month FROM range(1, 13)) m
  LEFT JOIN (SELECT site_id, indicator, month, avg(value) AS mean FROM f GROUP BY site_id, indicator, month) p
    ON p.site_id = i.site_id AND p.indicator = i.indicator AND p.month = m.month)
SELECT site_id, indicator, month, mean, avg(mean) OVER (PARTITION BY site_id, indicator) AS baseline,
       {_duck_above("PARTITION BY site_id, indicator")} AS above_baseline
FROM prof
""")
VOLATILITY_BY_INDICATOR_SQL = over_observations("""
SELECT name, mean, std, std * 100 / mean AS cv FROM (
  SELECT name, count(value) AS n, avg(value) AS mean,
         CASE WHEN bool_and(isfinite(value)) THEN stddev_samp(value) ELSE 'nan'::DOUBLE END AS std
  FROM obs WHERE kind = 'flow' GROUP BY name)
WHERE n >= 2 AND mean <> 0
""")
TOP_VOLATILE_INDICATORS_SQL = (
    "SELECT * FROM (SELECT (row_number() OVER (ORDER BY cv DESC, name))::INT AS rank, name, mean, std, cv FROM ("
    + VOLATILITY_BY_INDICATOR_SQL + ")) WHERE rank <= 12"
)
LAGGED_SERIES_SQL = over_observations("""
WITH p AS (SELECT indicator, period, avg(value) AS value FROM obs GROUP BY indicator, period)
SELECT a.indicator, a.period, a.value, b.value AS lagged
FROM p a LEFT JOIN p b ON b.indicator = a.indicator AND b.period = a.period - INTERVAL 1 MONTH
""")
FORMAT_KPI_REPORT_SQL = over_observations("""
WITH k AS (SELECT sum(value) FILTER (WHERE indicator = 'care_individual') AS care_individual,
                  sum(value) FILTER (WHERE indicator = 'care_family') AS care_family,
                  sum(value) FILTER (WHERE indicator = 'voc_job_placed') AS voc_job_placed,
                  avg(value) FILTER (WHERE indicator = 'res_current') AS res_current_mean FROM obs),
l AS (SELECT 'care_individual' AS kpi, care_individual AS value, true AS count FROM k
      UNION ALL SELECT 'care_family', care_family, true FROM k
      UNION ALL SELECT 'voc_job_placed', voc_job_placed, true FROM k
      UNION ALL SELECT 'res_current_mean', res_current_mean, false FROM k)
SELECT kpi, value,
       CASE WHEN value IS NULL OR isnan(value) THEN '—'
            WHEN value = 'inf'::DOUBLE THEN '∞' WHEN value = '-inf'::DOUBLE THEN '-∞'
            WHEN count THEN replace(format('{:,}', trunc(value)::BIGINT), ',', '.')
            ELSE format('{:.1f}', value) END AS text
FROM l
""")
