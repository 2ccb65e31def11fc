"""touchline: match analytics on Spark."""
