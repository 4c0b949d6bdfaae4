SELECT "column", n_missing, n_rows FROM (
    SELECT 1 AS pos, 'source_file' AS "column", count(*) FILTER (WHERE source_file IS NULL) AS n_missing, count(*) AS n_rows FROM flood_cells
    UNION ALL SELECT 2, 'date', count(*) FILTER (WHERE date IS NULL), count(*) FROM flood_cells
    UNION ALL SELECT 3, 'dayN', count(*) FILTER (WHERE dayN IS NULL), count(*) FROM flood_cells
    UNION ALL SELECT 4, 'long', count(*) FILTER (WHERE long IS NULL OR lower(CAST(long AS VARCHAR)) = 'nan'), count(*) FROM flood_cells
    UNION ALL SELECT 5, 'lat', count(*) FILTER (WHERE lat IS NULL OR lower(CAST(lat AS VARCHAR)) = 'nan'), count(*) FROM flood_cells
    UNION ALL SELECT 6, 'return_period', count(*) FILTER (WHERE return_period IS NULL OR lower(CAST(return_period AS VARCHAR)) = 'nan'), count(*) FROM flood_cells
    UNION ALL SELECT 7, 'dmg', count(*) FILTER (WHERE dmg IS NULL OR lower(CAST(dmg AS VARCHAR)) = 'nan'), count(*) FROM flood_cells
    UNION ALL SELECT 8, 'pop', count(*) FILTER (WHERE pop IS NULL OR lower(CAST(pop AS VARCHAR)) = 'nan'), count(*) FROM flood_cells
    UNION ALL SELECT 9, 'ingested_at', count(*) FILTER (WHERE ingested_at IS NULL), count(*) FROM flood_cells)
ORDER BY pos
