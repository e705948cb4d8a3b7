"""Gold star schema: three dimension tables and three fact tables, fully rebuilt or incrementally refreshed."""
