"""Readers for the captured inputs and the curated store."""
