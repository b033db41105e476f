"""Streaming data quality checks and repairs.

These queries use no watermarks, so late data is never dropped and results do not depend on arrival
order or micro-batch boundaries. When restarted with the same warehouse, each query resumes from
its checkpoint.
"""
