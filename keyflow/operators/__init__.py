"""DataFrame operators: ingest, transforms, aggregates, windows and keyed rules."""
