"""Column expressions for wire types, timestamps, JSON, namespaces, storage keys and text."""
