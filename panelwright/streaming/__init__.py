"""Incremental maintenance of the panels as deliveries arrive."""
