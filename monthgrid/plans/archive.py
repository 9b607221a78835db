"""Jobs over the legacy archive: consolidation, its errors and its audits.

Two curated tables are stored in the work folder and shared by every job:

* ``classified_rows``: every distinct archive sheet row with its outcome,
  resolved label and indicator code (the cells travel along);
* ``observations``: the long monthly table (OBS), partitioned by year, built
  from the recognised rows of registered files.

Both are rebuilt automatically when any input file changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthgrid.config import tune_session
from monthgrid.functions import parse_cell
from monthgrid.operators import corrections as C
from monthgrid.operators import normalize as N
from monthgrid.operators import quality as Q
from monthgrid.operators import registrations as R
from monthgrid.plans import over_observations
from monthgrid.sources.store import arranged, stored_table
from monthgrid.sources.tables import Tables, table_path

#: The tables that the observations are made from.
ARCHIVE_INPUTS = ("sheet_rows", "manifest", "aliases", "catalog", "layout_rules")
GRID_COLUMNS = ["source", "site_id", "row_idx", "label", "cells"]


def _inputs(tables_dir: str, *names: str) -> list[str]:
    return [table_path(tables_dir, n) for n in names]


def build_classified_rows(t: Tables) -> DataFrame:
    layout = N.Layout.from_rules(t.layout_rules)
    grid = t.sheet_rows.select(*GRID_COLUMNS)
    out = N.classify_rows(grid, layout, t.aliases)
    # Only recognised rows' cells are ever read again; the raw label is kept as clean_label.
    cells = F.when(F.col("outcome") == "recognised", F.col("cells")).alias("cells")
    return out.select("source", "site_id", "row_idx", cells, "clean_label", "outcome", "resolved_label", "indicator")


def classified_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored: every distinct archive sheet row, classified."""
    tune_session(spark)
    return stored_table(
        spark, "classified_rows", _inputs(tables_dir, "sheet_rows", "aliases", "layout_rules"),
        lambda: build_classified_rows(Tables(spark, tables_dir)),
    )


def build_observations(classified: DataFrame, manifest: DataFrame, catalog: DataFrame) -> DataFrame:
    """Recognised rows of registered files, stamped with their registered year."""
    registered = R.latest_registration(manifest).select("source", "year")
    rec = classified.where(F.col("outcome") == "recognised").select("source", "site_id", "indicator", "cells")
    # Put in order by year before each row becomes twelve, so that a twelfth of the rows moves.
    return N.observations(arranged(rec.join(registered, "source"), ["year"]), catalog)


def observation_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored OBS, partitioned by year, for every analytic to read."""
    t = Tables(spark, tables_dir)
    inputs = _inputs(tables_dir, *ARCHIVE_INPUTS)
    obs = stored_table(
        spark, "observations", inputs,
        lambda: build_observations(classified_rows(spark, tables_dir), t.manifest, t.catalog),
        partition_by=("year",),
    )
    return obs.select(*N.OBS_COLUMNS)


# ----------------------------------------------------------------- queries


def consolidate_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The long monthly observation table of all registered archive files.

    Also stores, next to it, the registered files that load nothing ('missing'
    or 'empty'; see ``archive_load_errors``).
    """
    obs = observation_table(spark, tables_dir)
    inputs = _inputs(tables_dir, "sheet_rows", "manifest", "aliases", "layout_rules")
    stored_table(spark, "archive_load_errors", inputs, lambda: archive_load_errors(spark, tables_dir))
    return obs


def archive_load_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered files that load nothing: 'missing' (no rows) or 'empty' (nothing recognised)."""
    t = Tables(spark, tables_dir)
    registered = R.latest_registration(t.manifest).select("source", "site_id", "year")
    classified = classified_rows(spark, tables_dir)
    loaded = classified.where(F.col("outcome") == "recognised").select("source")
    return Q.load_errors(registered, t.sheet_rows.select("source"), loaded)


def classify_sheet_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What consolidation does with every archive sheet row, and why."""
    return classified_rows(spark, tables_dir).select(
        "source", "row_idx", "clean_label", "outcome", "resolved_label", "indicator"
    )


def coerce_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw archive cell beside the number it parses to (or NULL)."""
    rows = Tables(spark, tables_dir).sheet_rows.select("source", "row_idx", "cells").dropDuplicates(
        ["source", "row_idx"]
    )
    cells = rows.select("source", "row_idx", F.posexplode("cells").alias("_pos", "raw"))
    return cells.select(
        "source", "row_idx", (F.col("_pos") + 1).alias("position"), "raw", parse_cell("raw").alias("value")
    ).withColumn("parsed", F.col("value").isNotNull())


def unknown_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels the alias table does not know, by frequency."""
    unknown = classified_rows(spark, tables_dir).where(F.col("outcome") == "unknown")
    return unknown.groupBy("resolved_label").agg(
        F.count("*").alias("n_rows"), F.count_distinct("source").alias("n_sources"),
        F.count_distinct("site_id").alias("n_sites"),
    )


def recover_misspelt_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly values of the registered rows that load only once misspelt labels are corrected."""
    t = Tables(spark, tables_dir)
    registered = R.latest_registration(t.manifest).select("source", "year")
    classified = classified_rows(spark, tables_dir).join(registered, "source", "left_semi")
    gained = C.recovered_rows(classified, N.Layout.from_rules(t.layout_rules), t.aliases).join(registered, "source")
    typed = t.sheet_rows.select("source", "row_idx", "label", "cells")
    rows = gained.join(typed, ["source", "row_idx"]).dropDuplicates(["source", "row_idx"])
    return N.coerce_values(N.unpivot_months(rows)).select(
        "site_id", "source", "year", "row_idx", "month", "label", "corrected", "indicator", "value"
    )


def audit_archive_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicators, filled and missing cells of every audited archive file."""
    return Q.archive_completeness(classified_rows(spark, tables_dir))


def select_best_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fullest registered file per site and year."""
    counts = Q.file_fill_counts(classified_rows(spark, tables_dir), constant=["site_id"])
    registered = R.latest_registration(Tables(spark, tables_dir).manifest)
    return Q.select_best_version(counts, registered)


def unregistered_archive_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive files that were never registered: audited, never loaded."""
    t = Tables(spark, tables_dir)
    return R.unregistered_files(t.sheet_rows, t.manifest)


def registration_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose registered year was changed, with their first and final year."""
    return R.registration_corrections(Tables(spark, tables_dir).manifest)


def load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows loaded and rows with a value, per year."""
    obs = observation_table(spark, tables_dir)
    return obs.groupBy("year").agg(F.count("*").alias("n_rows"), F.count("value").alias("n_filled"))


def available_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct years of the observation table, ascending."""
    return observation_table(spark, tables_dir).select("year").distinct().orderBy("year")


def duplicate_observation_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site-months where an indicator is reported more than once."""
    return Q.duplicate_observation_keys(observation_table(spark, tables_dir))


def site_year_fill_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months filled per site, year and indicator."""
    return Q.fill_matrix(observation_table(spark, tables_dir))


def last_reported_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest month each site reported any value."""
    return Q.last_reported_period(observation_table(spark, tables_dir), Tables(spark, tables_dir).sites)


def site_reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months between each site's first and last report with no value at all, as runs."""
    return Q.reporting_gaps(observation_table(spark, tables_dir))


def version_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cell-level changes between consecutive versions of each document in the archive.

    Versions share a folder and a file name up to the version marker (``_v1``,
    ``_v2``, ..., ``versão final``); see ``quality.version_changes``.  The
    registered year of the newer file is attached when it has one.
    """
    classified = classified_rows(spark, tables_dir).where(F.col("outcome") == "recognised")
    cells = N.coerce_values(N.unpivot_months(classified.select("source", "site_id", "indicator", "cells")))
    changes = Q.version_changes(cells.select("site_id", "source", "indicator", "month", "value"))
    registered = R.latest_registration(Tables(spark, tables_dir).manifest).select(
        F.col("source"), F.col("year").alias("registered_year")
    )
    return changes.join(registered, "source", "left")


def entry_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed entries of registered files that loading drops or distorts, for the sites to correct."""
    registered = R.latest_registration(Tables(spark, tables_dir).manifest).select("source", "year")
    recognised = classified_rows(spark, tables_dir).where(F.col("outcome") == "recognised")
    return Q.entry_errors(recognised.join(registered, "source"))


# ------------------------------------------------- DuckDB cross-check SQL
# Each constant states in DuckDB SQL what the job of the same name returns,
# over the input tables registered as views under their own names.


#: DuckDB expression parsing a stripped cell ``s`` the way ``parse_cell`` does.
DUCKDB_PARSE_CELL = (
    "CASE WHEN regexp_full_match(s, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(s AS DOUBLE) "
    "WHEN regexp_full_match(lower(s), '[+-]?(inf|infinity)') "
    "THEN CASE WHEN s LIKE '-%' THEN -'inf'::DOUBLE ELSE 'inf'::DOUBLE END END"
)
DUCKDB_STRIP = (
    "regexp_replace({x}, '^[\\t\\n\\x{{0B}}\\x{{0C}}\\r\\x{{1C}}-\\x{{1F}} \\x{{85}}\\x{{A0}}\\x{{1680}}"
    "\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]+|[\\t\\n\\x{{0B}}\\x{{0C}}\\r"
    "\\x{{1C}}-\\x{{1F}} \\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}"
    "\\x{{205F}}\\x{{3000}}]+$', '', 'g')"
)
LATEST_REGISTRATION_SQL = (
    "SELECT source, arg_max(site_id, k) AS site_id, arg_max(year, k) AS year FROM "
    "(SELECT *, epoch_us(registered_at)::HUGEINT * 100000 + year AS k FROM manifest) GROUP BY source"
)
FILE_FILL_COUNTS_SQL = f"""
SELECT source, any_value(site_id) AS site_id,
       count(*) FILTER (WHERE outcome = 'recognised') AS n_recognised,
       count(DISTINCT indicator) FILTER (WHERE outcome = 'recognised') AS n_indicators,
       coalesce(sum(filled) FILTER (WHERE outcome = 'recognised'), 0)::BIGINT AS n_filled
FROM (
  SELECT c.*, (SELECT count(*) FROM (SELECT {DUCKDB_PARSE_CELL} AS v
                 FROM (SELECT {DUCKDB_STRIP.format(x='c.cells[i]')} AS s FROM range(1, 13) t(i))) WHERE v IS NOT NULL
              ) AS filled
  FROM classified c
) GROUP BY source
"""

CONSOLIDATE_ARCHIVE_SQL = over_observations("SELECT * FROM obs")
ARCHIVE_LOAD_ERRORS_SQL = over_observations(f"""
SELECT g.source, g.site_id, g.year,
       CASE WHEN s.source IS NULL THEN 'missing' ELSE 'empty' END AS status,
       CASE WHEN s.source IS NULL THEN 'registered file has no rows in the archive'
            ELSE 'file has rows but no recognised indicator label' END AS message
FROM ({LATEST_REGISTRATION_SQL}) g
LEFT JOIN (SELECT DISTINCT source FROM sheet_rows) s ON s.source = g.source
WHERE g.source NOT IN (SELECT source FROM classified WHERE outcome = 'recognised')
""")
CLASSIFY_SHEET_ROWS_SQL = over_observations(
    "SELECT source, row_idx, clean_label, outcome, resolved_label, indicator FROM classified"
)
COERCE_CELLS_SQL = f"""
SELECT source, row_idx, position, raw, value, value IS NOT NULL AS parsed FROM (
  SELECT source, row_idx, position, raw, {DUCKDB_PARSE_CELL} AS value FROM (
    SELECT source, row_idx, position, cells[position] AS raw, {DUCKDB_STRIP.format(x='cells[position]')} AS s
    FROM (SELECT DISTINCT ON (source, row_idx) source, row_idx, cells FROM sheet_rows),
         LATERAL (SELECT unnest(range(1, len(cells) + 1)) AS position)))
"""
UNKNOWN_LABELS_SQL = over_observations("""
SELECT resolved_label, count(*) AS n_rows, count(DISTINCT source) AS n_sources, count(DISTINCT site_id) AS n_sites
FROM classified WHERE outcome = 'unknown' GROUP BY resolved_label
""")
AUDIT_ARCHIVE_COMPLETENESS_SQL = over_observations(f"""
SELECT source, site_id, n_indicators, n_filled, n_recognised * 12 - n_filled AS n_missing,
       CASE WHEN n_recognised = 0 THEN 'empty' END AS error
FROM ({FILE_FILL_COUNTS_SQL})
WHERE NOT contains(regexp_extract(source, '([^/]*)$', 1), 'anual')
  AND NOT contains(regexp_extract(source, '([^/]*)$', 1), 'completo')
""")
SELECT_BEST_VERSION_SQL = over_observations(f"""
SELECT f.site_id, g.year, arg_max(f.source, (f.n_filled, f.source)) AS source,
       max(f.n_filled) AS n_filled, count(*) AS n_candidates
FROM ({FILE_FILL_COUNTS_SQL}) f JOIN ({LATEST_REGISTRATION_SQL}) g ON g.source = f.source
GROUP BY f.site_id, g.year
""")
UNREGISTERED_ARCHIVE_FILES_SQL = """
SELECT source, site_id, count(DISTINCT row_idx) AS n_rows FROM sheet_rows
WHERE source NOT IN (SELECT source FROM manifest) GROUP BY source, site_id
"""
REGISTRATION_CORRECTIONS_SQL = """
SELECT source, arg_max(site_id, epoch_us(registered_at)::HUGEINT * 100000 + year) AS site_id,
       arg_min(year, epoch_us(registered_at)::HUGEINT * 100000 + year) AS first_year,
       arg_max(year, epoch_us(registered_at)::HUGEINT * 100000 + year) AS final_year,
       count(DISTINCT (year, registered_at)) AS n_registrations
FROM manifest GROUP BY source HAVING count(DISTINCT year) >= 2
"""
LOAD_SUMMARY_SQL = over_observations(
    "SELECT year, count(*) AS n_rows, count(value) AS n_filled FROM obs GROUP BY year"
)
AVAILABLE_YEARS_SQL = over_observations("SELECT DISTINCT year FROM obs ORDER BY year")
DUPLICATE_OBSERVATION_KEYS_SQL = over_observations("""
SELECT site_id, year, month, indicator, count(*) AS n_rows, count(DISTINCT source) AS n_sources,
       list_sort(list(DISTINCT source)) AS sources, count(value) AS n_values,
       coalesce(min(value) <> max(value), false) AS values_differ
FROM obs GROUP BY site_id, year, month, indicator HAVING count(*) > 1
""")
SITE_YEAR_FILL_MATRIX_SQL = over_observations("""
SELECT site_id, year, indicator, count(DISTINCT month) FILTER (WHERE value IS NOT NULL) AS n_months_filled,
       max(month) FILTER (WHERE value IS NOT NULL) AS last_month_filled
FROM obs GROUP BY site_id, year, indicator
""")
SITE_REPORTING_GAPS_SQL = over_observations("""
WITH r AS (SELECT DISTINCT site_id, period FROM obs WHERE value IS NOT NULL),
s AS (SELECT site_id, min(period) AS f, max(period) AS l FROM r GROUP BY site_id),
m AS (SELECT site_id, CAST(unnest(generate_series(f, l, INTERVAL 1 MONTH)) AS DATE) AS period FROM s),
g AS (SELECT m.site_id, m.period,
             year(m.period) * 12 + month(m.period) - row_number() OVER (PARTITION BY m.site_id ORDER BY m.period) AS run
      FROM m WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.site_id = m.site_id AND r.period = m.period))
SELECT site_id, period, min(period) OVER (PARTITION BY site_id, run) AS gap_start,
       count(*) OVER (PARTITION BY site_id, run) AS gap_months
FROM g
""")
LAST_REPORTED_PERIOD_SQL = over_observations("""
SELECT s.site_id, s.site_name, l.period AS last_period, coalesce(l.n, 0) AS n_indicators
FROM sites s LEFT JOIN (
  SELECT site_id, arg_max(period, period) AS period, arg_max(n, period) AS n FROM (
    SELECT site_id, period, count(DISTINCT indicator) AS n FROM obs WHERE value IS NOT NULL GROUP BY site_id, period)
  GROUP BY site_id) l ON l.site_id = s.site_id
""")
ENTRY_ERROR_REPORT_SQL = over_observations(f"""
WITH typed AS (
  SELECT site_id, source, year, row_idx, indicator, position, raw, s, {DUCKDB_PARSE_CELL} AS value FROM (
    SELECT r.site_id, r.source, g.year, r.row_idx, r.indicator, p.position, r.cells[p.position] AS raw,
           {DUCKDB_STRIP.format(x='r.cells[p.position]')} AS s
    FROM classified r JOIN ({LATEST_REGISTRATION_SQL}) g ON g.source = r.source,
         (SELECT range::INT AS position FROM range(1, 14)) p
    WHERE r.outcome = 'recognised')),
sums AS (
  SELECT source, row_idx, sum(value) FILTER (WHERE position < 13) AS months,
         bool_or(isinf(value)) AS infinite FROM typed GROUP BY source, row_idx)
SELECT site_id, source, year, row_idx, position AS month, indicator, problem, raw FROM (
  SELECT *, CASE WHEN value IS NULL THEN CASE WHEN s <> '' AND lower(s) <> 'nan' THEN 'text' END
                 WHEN isinf(value) THEN 'infinite' WHEN value < 0 THEN 'negative'
                 WHEN value <> trunc(value) THEN 'fraction' END AS problem
  FROM typed WHERE position < 13) WHERE problem IS NOT NULL
UNION ALL
SELECT site_id, source, year, row_idx, NULL, indicator, 'total', raw
FROM typed JOIN sums USING (source, row_idx)
WHERE position = 13 AND NOT infinite AND abs(value - months) > 0.001
""")
