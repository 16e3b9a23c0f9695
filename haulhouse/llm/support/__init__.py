"""Shared utilities for corpus operators: inputs, array helpers, compact shuffles and lookups."""
