"""Column-level helpers: JSON decoding, declared document schemas, run dates and paths."""
