"""Replication jobs and table specs."""
