WITH published AS ({published}), boundaries AS ({boundaries}),
folded AS (
    SELECT label, trim(regexp_replace(lower(label), '[\p{Z}\t-\r\x{85}]+', ' ', 'g')) AS fold
    FROM (SELECT unnest([region, province]) AS label FROM published UNION SELECT unnest([region, prov]) FROM boundaries)
), standard AS (
    SELECT kind, fold, first(label ORDER BY features DESC, label) AS spelling
    FROM (
        SELECT kind, label, count(*) AS features FROM boundaries UNPIVOT (label FOR kind IN (region, prov)) GROUP BY ALL
    )
    JOIN folded USING (label)
    GROUP BY ALL
)
SELECT region, province, sr.spelling AS standard_region, sp.spelling AS standard_province,
    count(*) AS project_count, sum(budget)::DECIMAL(28, 2) AS total_budget
FROM published
JOIN folded AS r ON r.label = region
JOIN folded AS p ON p.label = province
LEFT JOIN standard AS sr ON sr.kind = 'region' AND sr.fold = r.fold
LEFT JOIN standard AS sp ON sp.kind = 'prov'
    AND sp.fold = regexp_replace(regexp_replace(p.fold, ' deo$', ''), ' \d+(st|nd|rd|th)$', '')
GROUP BY ALL
