"""Read-only reports computed from parsed documents and lookup tables."""
