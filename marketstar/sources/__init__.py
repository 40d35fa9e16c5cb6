"""Reading raw extracts and writing tables: typed readers, sinks, versioned folders, keyed tables."""
