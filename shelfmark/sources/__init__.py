"""Sources: the stored catalog and raw tables, and the search service."""
