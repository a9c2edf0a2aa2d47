"""Readers and writers for the warehouse's external inputs and outputs."""
