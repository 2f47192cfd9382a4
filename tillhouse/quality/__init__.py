"""Data quality: rejected records and their reasons, source file issues, and reconciliation between layers."""
