"""Change data capture, medallion layers and fleet analytics for mine haulage trips, on Spark."""
