WITH tagged AS (
    SELECT CASE WHEN regexp_matches(regexp_extract(source_file, '([^/]+)/[^/]+/[^/]+$', 1), '_(r[0-9])$')
                THEN regexp_extract(regexp_extract(source_file, '([^/]+)/[^/]+/[^/]+$', 1), '_(r[0-9])$', 1) END AS model,
           CASE WHEN contains(regexp_extract(source_file, '([^/]+)/[^/]+/[^/]+$', 1), 'SSP3') THEN 'historic'
                ELSE 'projected' END AS period,
           source_file, date, long AS lon, lat, return_period, dmg, pop, ingested_at
    FROM flood_cells
)
SELECT model, period, source_file, date, lon, lat, return_period, dmg, pop, min(ingested_at) AS ingested_at
FROM tagged WHERE model IS NOT NULL GROUP BY ALL
