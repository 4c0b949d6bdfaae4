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
SELECT model, period, date, lon, lat,
       b.return_period AS return_period, b.dmg AS dmg, b.pop AS pop, b.ingested_at AS ingested_at, copies
FROM (
    SELECT model, period, date, lon, lat, count(*) AS copies,
           arg_max({'return_period': return_period, 'dmg': dmg, 'pop': pop, 'ingested_at': ingested_at},
                   (ingested_at, dmg, coalesce(return_period, -1e308), coalesce(pop, -1e308))) AS b
    FROM tagged WHERE model IS NOT NULL GROUP BY ALL)
