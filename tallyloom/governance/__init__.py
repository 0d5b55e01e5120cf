"""Data governance: column profiling, naming conventions and access control."""
