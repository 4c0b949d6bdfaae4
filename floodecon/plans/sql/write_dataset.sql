SELECT 'flood_cells' AS file, count(*) AS rows FROM flood_cells
