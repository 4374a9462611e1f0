"""Whole runs built from the operators: dry runs, exports, readiness and run history."""
