"""The k-nearest-neighbour join used for imputation and oversampling.

Spatial partitioning and pruning avoid unnecessary pairwise comparisons:

1. A small sample is used to partition each group's space into cells with similar donor counts.
   Cells that are still too large for a task are split recursively on the executors.
2. Each query is compared with the donors in the cells that contain it. The k-th smallest distance
   gives a search radius that contains all of its true neighbours.
3. Only the other cells within that radius are then searched, and the k nearest donors are kept.

Sampling affects only the partitioning, never the result. Cells with too many queries are sharded,
so every task has a bounded input. Exact duplicates of a donor beyond the first k can never be
selected, and are dropped from oversized cells.
"""
