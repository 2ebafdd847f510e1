"""Readers for landed data and writers for warehouse tables."""
