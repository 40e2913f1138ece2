"""Shipment milestones: change records, tracking payloads and status rows."""
