"""Brute-force reference implementations that compute each job's expected output with plain in-memory loops.

They share no code with the library. Each function is named after its job and yields the expected rows as tuples.
"""
