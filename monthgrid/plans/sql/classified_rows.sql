-- Every distinct archive sheet row, classified (DuckDB dialect).
-- Reads sheet_rows, aliases and layout_rules.
SELECT r.source, r.site_id, r.row_idx, r.label, r.cells, r.clean_label,
       CASE WHEN orphan THEN 'orphan_child'
            WHEN r.base IN ('child', 'other') AND a.indicator IS NOT NULL THEN 'recognised'
            WHEN r.base IN ('child', 'other') THEN 'unknown'
            ELSE base END AS outcome,
       r.resolved_label,
       CASE WHEN NOT orphan THEN a.indicator END AS indicator
FROM (
    SELECT *,
           CASE WHEN base = 'child' AND parent <> ''
                     THEN parent || '_' || (SELECT max(suffix) FROM layout_rules l
                                            WHERE l.rule = 'child' AND l.text = clean_label)
                WHEN base IN ('child', 'other') THEN clean_label END AS resolved_label,
           base = 'child' AND coalesce(parent, '') = '' AS orphan
    FROM (
        SELECT *,
               last_value(CASE WHEN base = 'parent' THEN clean_label WHEN base = 'other' THEN '' END IGNORE NULLS)
                   OVER (PARTITION BY source ORDER BY row_idx
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS parent
        FROM (
            SELECT *,
                   CASE WHEN clean_label IS NULL OR clean_label = '' OR clean_label = 'nan' THEN 'blank'
                        WHEN EXISTS (SELECT 1 FROM layout_rules l
                                     WHERE l.rule = 'title_prefix' AND starts_with(clean_label, l.text)) THEN 'title'
                        WHEN clean_label IN (SELECT text FROM layout_rules WHERE rule = 'section') THEN 'section'
                        WHEN clean_label IN (SELECT text FROM layout_rules WHERE rule = 'parent') THEN 'parent'
                        WHEN clean_label IN (SELECT text FROM layout_rules WHERE rule = 'child') THEN 'child'
                        ELSE 'other' END AS base
            FROM (
                SELECT source, site_id, row_idx, label, cells,
                       regexp_replace(label,
                           '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
                           '', 'g') AS clean_label
                FROM (SELECT DISTINCT ON (source, row_idx) * FROM sheet_rows)
            )
        )
    )
) r
LEFT JOIN aliases a ON a.label = r.resolved_label AND NOT r.orphan
