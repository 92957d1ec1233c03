"""Audience analytics: reach, frequency, overlap, funnels and lead identity resolution."""
