"""Machine learning models for detecting duplicates and fanout that rule-based checks miss."""
