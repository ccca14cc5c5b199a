"""Column-level predicates and expressions used by the reports."""
