"""Column expressions for text parsing, timestamp arithmetic, binning, geometry and statistics."""
