"""Batch pipeline from warehouse snapshots to diff extracts, signed change events and deliveries."""
