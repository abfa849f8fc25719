"""Default service settings shared by all jobs."""

# Defaults for omitted request parameters.
CONFIDENCE_MIN = 0.0
BINS = 5

# Time to live of a cached result, measured from when it is written.
TTL_SECONDS = 60

# Minimum detection confidence for a building to be trusted in maps and rankings.
TRUSTED_CONFIDENCE = 0.7

# Histogram bin counts that clients request.
CLIENT_BIN_COUNTS = (2, 3, 5, 7, 10, 12, 15, 20, 25, 30)

# Levels of the three experiment factors, in report order.
DISTRIBUTIONS = ("zipf", "uniform")
POLICIES = ("lru", "lfu")
MEMORY_SIZES = ("10mb", "25mb", "50mb", "200mb", "500mb")
