"""Column-level functions: parsing, normalisation, geometry and arithmetic."""
