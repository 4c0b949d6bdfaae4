SELECT lon, lat, 6378137.0 * radians(lon) AS x, 6378137.0 * ln(tan(pi() / 4 + radians(lat) / 2)) AS y
FROM (SELECT DISTINCT long AS lon, lat FROM flood_cells)
