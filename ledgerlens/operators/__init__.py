"""Reusable DataFrame operators: de-duplication, latest-per-key, ordinals, unions."""
