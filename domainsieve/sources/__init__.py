"""Read raw tables and write results."""
