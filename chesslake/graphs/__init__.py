"""Iterative algorithms on the graph of players and their opponents.

Each algorithm starts from one edge per player pair, regardless of how many games the pair played.
Every iteration joins vertex attributes to the edges. When the player count is known to be small,
the attributes are broadcast so the edges are not shuffled. Otherwise a shuffle join is used, and
adaptive query execution (AQE) splits the skewed partitions of the most active players across
tasks. Results are checkpointed to shared storage every few iterations, which limits recomputation
after an executor is lost.
"""
