SELECT * FROM bus_positions WHERE linha = 'BRTLAGO'
