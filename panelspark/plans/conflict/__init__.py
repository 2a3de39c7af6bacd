"""Conflict reports: where and when unrest occurs, and its effect on food prices."""
