"""Schema-agnostic DataFrame operators that detect, diagnose and repair fanout."""
