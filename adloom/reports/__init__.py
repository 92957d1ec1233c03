"""Delivery, action and attribution reports computed from the event log."""
