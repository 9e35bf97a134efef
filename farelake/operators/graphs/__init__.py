"""Graph algorithms as iterative joins and aggregations over an edge list (``source``, ``target``, ``weight``).

Each algorithm runs to convergence, checkpoints its state in the shared folder, and collects only a single row to the
driver for each convergence check.
"""
