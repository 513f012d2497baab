"""Data sources: input tables, report endpoints and feed file directories."""
