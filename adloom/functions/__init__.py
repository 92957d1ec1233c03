"""Scalar expressions shared across jobs: strict parsing, ratios and event predicates."""
