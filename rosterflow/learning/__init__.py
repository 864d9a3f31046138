"""Machine learning jobs: entity resolution, country imputation and hourly anomaly detection."""
