SELECT * FROM bus_positions
