"""Readers and writers for the landed-line, point and centroid tables."""
