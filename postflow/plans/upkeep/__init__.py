"""Maintenance plans for recovery, migration, repair and retention of stored data."""
