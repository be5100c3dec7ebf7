"""Runnable plans: each function reads the tables of a folder and returns a result DataFrame."""
