"""Statistics and data quality checks for tables with missing values. Column names are passed as parameters."""
