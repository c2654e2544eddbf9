"""Column functions built from Spark built-ins: strict parsing, splitting, formatting."""
