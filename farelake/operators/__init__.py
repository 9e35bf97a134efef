"""DataFrame operators that Spark lacks, or whose naive implementation would send a hot key to a single task."""
