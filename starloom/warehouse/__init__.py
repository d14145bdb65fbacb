"""Warehouse targets for output tables, and a loader that writes one complete table at a time."""
