"""One-to-one assignment of drivers to riders.

Every method takes *edges*, `(<keys>, riderid, driverid, cost)` with one row per pair, and returns
the matched edges. The key columns identify independent problems. Work is partitioned by size: a
small problem is solved in a single task, a large one is first split into connected components, and
a component that is still too large is solved iteratively across the cluster.
"""
