"""Warehouse jobs: loads, star schema builds, full refresh and incremental updates."""
