"""Rerunnable jobs that write and maintain tables and models at the given locations."""
