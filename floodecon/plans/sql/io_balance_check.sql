-- After shared/io_accounts.sql, whose relations it uses.
panel AS (
    SELECT table_id, year, region, sector, gva_native, gva, kstock_native, kstock,
           CASE WHEN sum(gva) OVER (PARTITION BY table_id, region) = 0 THEN NULL
                ELSE gva / sum(gva) OVER (PARTITION BY table_id, region) END AS gva_share,
           output_native, output, final_demand_native, final_demand
    FROM panel0
)
SELECT table_id, region, sector, published_total, sales, published_total - sales AS gap
FROM (
    SELECT i.table_id, i.region, i.sector, i.published_total,
           coalesce(zs.v, 0.0) + coalesce(f.v, 0.0) AS sales, i.n_cells
    FROM (SELECT t.table_id, d.cells[1] AS region, d.cells[2] AS sector, len(d.cells) AS n_cells,
                 try_cast(nullif(trim(d.cells[t.width]), '') AS DOUBLE) AS published_total
          FROM data d JOIN tabs t USING (table_name)) i
    LEFT JOIN (SELECT table_id, src_region, src_sector, sum(value) AS v FROM z GROUP BY ALL) zs
      ON zs.table_id = i.table_id AND zs.src_region = i.region AND zs.src_sector = i.sector
    LEFT JOIN (SELECT table_id, src_region, src_sector, sum(coalesce(try_cast(trim(txt) AS DOUBLE), 0.0)) AS v
               FROM grid WHERE pos BETWEEN n + 4 AND width - 1 GROUP BY ALL) f
      ON f.table_id = i.table_id AND f.src_region = i.region AND f.src_sector = i.sector)
WHERE published_total IS NULL OR abs(published_total - sales) > 0.0005 * n_cells
