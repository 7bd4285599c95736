"""Revenue report ingestion, corrections, monthly and seasonal gross, and data quality checks."""
