"""Event type and webhook subscription registries."""
