"""Label exports to the warehouse, with related integrity checks and snapshots."""
