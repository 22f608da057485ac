"""Composite jobs: the order-item fact, the marts and the business reports."""
