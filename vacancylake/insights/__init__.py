"""Exact analyses beyond the five marts: locations, employers, skill stacks, reposts and taxonomy maintenance."""
