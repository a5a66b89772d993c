"""Graph algorithms on DataFrames, and analyses of the links between posts.

Iterations are materialized in the shared checkpoint directory, which truncates lineage and lets a job
survive executor loss. Hot keys (high-degree nodes) are detected during each write and salted in the next join.
"""
