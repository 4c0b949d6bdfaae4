-- After shared/io_accounts.sql, whose relations it uses.
panel AS (
    SELECT table_id, year, region, sector, gva_native, gva, kstock_native, kstock,
           CASE WHEN sum(gva) OVER (PARTITION BY table_id, region) = 0 THEN NULL
                ELSE gva / sum(gva) OVER (PARTITION BY table_id, region) END AS gva_share,
           output_native, output, final_demand_native, final_demand
    FROM panel0
)
SELECT table_id, year, region, sector,
       CASE WHEN t = 0 OR t IS NULL THEN NULL ELSE gva_share / t END AS share
FROM (SELECT *, sum(gva_share) OVER (PARTITION BY table_id, region) AS t FROM panel WHERE sector IN ('Crop and animal farming', 'Food, drinks and tobacco', 'Chemicals, plastics ', 'Metals and machinery', 'Vehicles and transport equipment', 'Electricity and gas', 'Construction', 'Transport and storage'))
