"""Reusable DataFrame transforms the jobs are composed from."""
