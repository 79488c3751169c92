"""Data quality checks and descriptive statistics for ratings."""
