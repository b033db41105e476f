"""Multi-step, multi-table workflows: suites, declarative checks, publishing and loads."""
