"""Reports over parsed games, each implemented as a DataFrame transformation.

Unless noted otherwise, strings are compared exactly and input rows are not deduplicated.
"""
