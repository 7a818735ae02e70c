"""Batch jobs: each reads from one location, applies operators, and publishes to another."""
