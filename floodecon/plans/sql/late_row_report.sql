SELECT c.source_file, count(*) AS rows, f.first_landed,
       count(*) FILTER (WHERE epoch_us(c.ingested_at) - epoch_us(f.first_landed) > 86400000000) AS late_rows,
       CAST(floor(max(epoch_us(c.ingested_at) - epoch_us(f.first_landed)) / 1000000) AS BIGINT) AS max_delay_s
FROM flood_cells c JOIN (SELECT source_file, min(ingested_at) AS first_landed FROM flood_cells GROUP BY ALL) f
  USING (source_file)
GROUP BY c.source_file, f.first_landed
