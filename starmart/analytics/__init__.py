"""Listening analytics beyond the five standard reports."""
