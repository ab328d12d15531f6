"""Column profiles, data quality recommendations, correlations and chart data."""
