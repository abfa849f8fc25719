SELECT zone_a, zone_b, confidence_min, density_a, density_b, winner FROM answers WHERE query_type = 'q4'
