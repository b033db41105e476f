"""Schema-validated readers for raw extracts, and table storage for results."""
