WITH tagged AS (
    SELECT CASE WHEN regexp_matches(regexp_extract(source_file, '([^/]+)/[^/]+/[^/]+$', 1), '_(r[0-9])$')
                THEN regexp_extract(regexp_extract(source_file, '([^/]+)/[^/]+/[^/]+$', 1), '_(r[0-9])$', 1) END AS model,
           CASE WHEN contains(regexp_extract(source_file, '([^/]+)/[^/]+/[^/]+$', 1), 'SSP3') THEN 'historic'
                ELSE 'projected' END AS period,
           source_file, date, dayN AS day_n, long AS lon, lat,
           CASE WHEN lower(CAST(return_period AS VARCHAR)) = 'nan' THEN NULL ELSE return_period END AS return_period,
           dmg, pop, ingested_at
    FROM flood_cells
)
SELECT model, period, count(*) AS rows, count(DISTINCT date) AS days, min(date) AS first_date,
       max(date) AS last_date, count(DISTINCT (lon, lat)) AS points, sum(dmg) AS dmg,
       count(*) FILTER (WHERE return_period IS NULL) AS nan_return_periods
FROM tagged GROUP BY ALL
