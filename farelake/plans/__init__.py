"""Jobs and reports.

Each has two forms. The generic function takes DataFrames or paths and is fully parameterized. The entry point takes
``(spark, data_dir)``: it runs on the standard tables in a data directory, writes any output to a new location under
the cluster's shared directory, and returns the result.
"""
