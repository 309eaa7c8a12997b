"""Readers and writers: raw feed, stored collection, feature runs, models, requests."""
