WITH lines AS (
    SELECT DISTINCT table_name, line_no, cells FROM io_sheets
),
data AS (
    SELECT * FROM lines WHERE line_no >= 2 AND len(cells) > 3
),
tabs AS (
    SELECT d.table_name,
           CASE WHEN regexp_matches(d.table_name, '^(.+)-([0-9]{4})$')
                THEN regexp_extract(d.table_name, '^(.+)-([0-9]{4})$', 1) || '_'
                     || regexp_extract(d.table_name, '^(.+)-([0-9]{4})$', 2) || '_full_sectors_full_regions'
           END AS table_id,
           CASE WHEN regexp_matches(d.table_name, '^(.+)-([0-9]{4})$')
                THEN regexp_extract(d.table_name, '^(.+)-([0-9]{4})$', 1) END AS basename,
           CASE WHEN regexp_matches(d.table_name, '^(.+)-([0-9]{4})$')
                THEN CAST(regexp_extract(d.table_name, '^(.+)-([0-9]{4})$', 2) AS INTEGER) END AS year,
           count(*) AS n, h0.cells AS h0, h1.cells AS h1, len(h0.cells) AS width
    FROM data d
    JOIN lines h0 ON h0.table_name = d.table_name AND h0.line_no = 0
    JOIN lines h1 ON h1.table_name = d.table_name AND h1.line_no = 1
    GROUP BY d.table_name, h0.cells, h1.cells
),
grid AS (
    SELECT t.table_id, t.n, t.width, d.line_no, d.cells[1] AS src_region, d.cells[2] AS src_sector,
           p.pos, d.cells[p.pos] AS txt, t.h0[p.pos] AS col_region, t.h1[p.pos] AS col_label
    FROM data d JOIN tabs t USING (table_name)
    CROSS JOIN LATERAL (SELECT unnest(range(4, t.width)) AS pos) p
),
z AS (
    SELECT table_id, src_region, src_sector, col_region AS dst_region, col_label AS dst_sector,
           coalesce(try_cast(trim(txt) AS DOUBLE), 0.0) AS value
    FROM grid WHERE pos BETWEEN 4 AND n + 3 AND coalesce(try_cast(trim(txt) AS DOUBLE), 0.0) <> 0
),
y_raw AS (
    SELECT table_id, src_region, src_sector, col_region AS dst_region, col_label AS category,
           coalesce(try_cast(trim(txt) AS DOUBLE), 0.0) AS value
    FROM grid WHERE pos BETWEEN n + 4 AND width - 1 AND coalesce(try_cast(trim(txt) AS DOUBLE), 0.0) <> 0
),
industries AS (
    SELECT t.table_id, d.cells[1] AS region, d.cells[2] AS sector,
           try_cast(nullif(trim(d.cells[t.width]), '') AS DOUBLE) AS published_total
    FROM data d JOIN tabs t USING (table_name)
),
y AS (
    SELECT table_id, src_region, src_sector, dst_region, category,
           CASE WHEN sum(value) OVER (PARTITION BY table_id, src_region, src_sector) < 0 AND value < 0
                THEN 0.0 ELSE value END AS value
    FROM y_raw
),
y_rep AS (SELECT * FROM y WHERE value <> 0),
output AS (
    SELECT i.table_id, i.region, i.sector,
           coalesce(zs.v, 0.0) + coalesce(ys.v, 0.0) AS output
    FROM industries i
    LEFT JOIN (SELECT table_id, src_region, src_sector, sum(value) AS v FROM z GROUP BY ALL) zs
      ON zs.table_id = i.table_id AND zs.src_region = i.region AND zs.src_sector = i.sector
    LEFT JOIN (SELECT table_id, src_region, src_sector, sum(value) AS v FROM y_rep GROUP BY ALL) ys
      ON ys.table_id = i.table_id AND ys.src_region = i.region AND ys.src_sector = i.sector
),
raw_va AS (
    SELECT o.table_id, o.region, o.sector, o.output, o.output - coalesce(b.v, 0.0) AS gva_raw
    FROM output o
    LEFT JOIN (SELECT table_id, dst_region, dst_sector, sum(value) AS v FROM z GROUP BY ALL) b
      ON b.table_id = o.table_id AND b.dst_region = o.region AND b.dst_sector = o.sector
),
editions AS (SELECT basename, mrio, unit, monetary_factor FROM io_editions),
tables AS (
    SELECT t.table_id, t.basename, t.year, t.n, e.mrio, e.unit, e.monetary_factor
    FROM tabs t LEFT JOIN editions e ON e.basename = t.basename
),
panel0 AS (
    SELECT r.table_id, t.year, r.region, r.sector,
           CASE WHEN r.gva_raw < 0 THEN 0.0 ELSE r.gva_raw END AS gva_native,
           CASE WHEN r.gva_raw < 0 THEN 0.0 ELSE r.gva_raw END * t.monetary_factor AS gva,
           CASE WHEN r.gva_raw < 0 THEN 0.0 ELSE r.gva_raw END * c.capital_ratio AS kstock_native,
           CASE WHEN r.gva_raw < 0 THEN 0.0 ELSE r.gva_raw END * c.capital_ratio * t.monetary_factor AS kstock,
           r.output AS output_native, r.output * t.monetary_factor AS output,
           coalesce(fd.v, 0.0) AS final_demand_native, coalesce(fd.v, 0.0) * t.monetary_factor AS final_demand
    FROM raw_va r
    JOIN tables t ON t.table_id = r.table_id
    LEFT JOIN capital_ratios c ON c.sector = r.sector
    LEFT JOIN (SELECT table_id, src_region, src_sector, sum(value) AS v FROM y_rep GROUP BY ALL) fd
      ON fd.table_id = r.table_id AND fd.src_region = r.region AND fd.src_sector = r.sector
),
