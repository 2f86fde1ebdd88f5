"""Writers that export warehouse data to external systems."""
