"""Size limits on data that is broadcast, collected to the driver or processed by a single task.

The limits are independent of input size. Operators compare exact row counts against them and fall back to
a fully distributed plan when they are exceeded. They are read at call time, so a deployment can tune them.
"""

# A checkpointed table up to this size is processed as a single partition to avoid shuffles.
SINGLE_PARTITION_ROWS = 50_000

# Maximum size of a broadcast table, measured as rows times values per row.
BROADCAST_VALUES = 4_000_000

# Maximum narrow rows per key in one task; larger keys are split across tasks.
TASK_ROWS = 1_000_000

# Maximum rows per group that one task sorts for running totals; larger groups are range-partitioned.
WINDOW_ROWS = 100_000

# Number of most frequent join keys to salt. Every other key then holds less than
# 1 / SALTED_KEYS of the rows.
SALTED_KEYS = 10_000

# Points per side of one block of the pairwise distance matrix.
BLOCK_POINTS = 2_048

# Number of pivots used to partition high-dimensional vectors into regions.
PIVOTS = 1_024

# Expected size of the weighted sample used to choose initial centers.
SUMMARY_POINTS = 4_096

# Maximum number of groups whose full linkage matrix may be held in memory.
MATRIX_GROUPS = 2_000

# Maximum cardinality of a one-hot encoded column.
CATEGORIES = 10_000

# Maximum rows of a settings table or model registry that may be collected to the driver.
REGISTER_ROWS = 10_000

# Maximum number of independent Spark jobs submitted concurrently.
CONCURRENT_JOBS = 8
