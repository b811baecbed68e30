"""Models trained on pickups: demand centres, a density mixture model and next-day forecasts."""
