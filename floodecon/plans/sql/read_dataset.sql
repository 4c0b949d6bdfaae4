SELECT * FROM flood_cells
