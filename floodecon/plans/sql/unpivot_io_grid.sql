-- After shared/io_accounts.sql, whose relations it uses.
panel AS (
    SELECT table_id, year, region, sector, gva_native, gva, kstock_native, kstock,
           CASE WHEN sum(gva) OVER (PARTITION BY table_id, region) = 0 THEN NULL
                ELSE gva / sum(gva) OVER (PARTITION BY table_id, region) END AS gva_share,
           output_native, output, final_demand_native, final_demand
    FROM panel0
)
SELECT i.table_id, i.region, i.sector, i.published_total, coalesce(f.v, 0.0) AS fd_total
FROM industries i LEFT JOIN (
    SELECT table_id, src_region, src_sector, sum(coalesce(try_cast(trim(txt) AS DOUBLE), 0.0)) AS v
    FROM grid WHERE pos BETWEEN n + 4 AND width - 1 GROUP BY ALL) f
  ON f.table_id = i.table_id AND f.src_region = i.region AND f.src_sector = i.sector
