"""Readers, writers and utilities for the shared working directory."""
