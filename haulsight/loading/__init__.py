"""Load staged CSV files into typed tables and run data quality checks on the result."""
