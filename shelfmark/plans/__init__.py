"""Plans: reports, catalog analyses and load jobs built from DataFrame operations."""
