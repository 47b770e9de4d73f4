"""Readers and writers for the landing zone, the warehouse tables and the API."""
