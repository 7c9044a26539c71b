"""Output storage: the warehouse, its CSV exports and tables, and shared scratch space."""
