"""Aggregate sightings into one row per jam and update that table incrementally."""
