"""Batch jobs that compose operators to move data from one lake layer to the next.

A job takes a list of months and processes them all in the same Spark stages. It overwrites only
those months, so it is safe to rerun after a failure. Errors are raised, never swallowed.
"""
