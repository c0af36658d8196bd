"""Datasets for each section of the pairing report, computed for all pairings at once.

Reports are looked up by driver codes, so rows with either code missing are excluded.
"""
