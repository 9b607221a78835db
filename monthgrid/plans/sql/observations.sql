-- The monthly observation table (DuckDB dialect), from the CTE `classified`
-- (classified_rows.sql) and the manifest and catalog tables.
SELECT r.site_id, r.source, g.year, m.month,
       ['JAN','FEV','MAR','ABR','MAI','JUN','JUL','AGO','SET','OUT','NOV','DEZ'][m.month] AS month_name,
       make_date(g.year, m.month, 1) AS period, r.indicator,
       CASE WHEN regexp_full_match(s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(s AS DOUBLE)
            WHEN regexp_full_match(lower(s), '[+-]?(inf|infinity)')
                 THEN CASE WHEN s LIKE '-%' THEN -'inf'::DOUBLE ELSE 'inf'::DOUBLE END
       END AS value,
       coalesce(c.name, r.indicator) AS name,
       coalesce(c.area, 'Estoque/Educação') AS area,
       coalesce(c.kind, 'flow') AS kind
FROM (SELECT * FROM classified WHERE outcome = 'recognised') r
JOIN (SELECT source, arg_max(year, epoch_us(registered_at)::HUGEINT * 100000 + year) AS year
      FROM manifest GROUP BY source) g ON g.source = r.source
CROSS JOIN (SELECT range::INT AS month FROM range(1, 13)) m
LEFT JOIN catalog c ON c.indicator = r.indicator,
LATERAL (SELECT regexp_replace(r.cells[m.month],
    '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
    '', 'g') AS s) p
