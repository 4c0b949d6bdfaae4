-- After shared/io_accounts.sql, whose relations it uses.
panel AS (
    SELECT table_id, year, region, sector, gva_native, gva, kstock_native, kstock,
           CASE WHEN sum(gva) OVER (PARTITION BY table_id, region) = 0 THEN NULL
                ELSE gva / sum(gva) OVER (PARTITION BY table_id, region) END AS gva_share,
           output_native, output, final_demand_native, final_demand
    FROM panel0
)
SELECT t.table_id, coalesce(f.c, 0) AS n_flows, coalesce(d.c, 0) AS n_demand
FROM tables t
LEFT JOIN (SELECT table_id, count(*) AS c FROM z GROUP BY ALL) f ON f.table_id = t.table_id
LEFT JOIN (SELECT table_id, count(*) AS c FROM y_rep GROUP BY ALL) d ON d.table_id = t.table_id
WHERE t.year IS NOT NULL AND t.monetary_factor IS NOT NULL
