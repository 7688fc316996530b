"""Star schemas and reports built from flat sales files."""
