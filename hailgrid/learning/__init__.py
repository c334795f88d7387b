"""Models of travel time and demand, fitted with distributed aggregations."""
