"""Readers and writers for warehouse tables, CSV files, versioned result tables and scratch space."""
