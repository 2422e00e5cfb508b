"""Column-level functions: label recoding, IEEE division, rounding, cell parsing, bands."""
