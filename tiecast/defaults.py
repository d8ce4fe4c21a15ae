"""Default parameters for the link prediction jobs."""

# Group (company) ids range from 0 to NUM_GROUPS - 1. Counters must be below COUNTER_LIMIT.
NUM_GROUPS = 5
COUNTER_LIMIT = 2**31

# Candidate pairs are sharded by their smaller node id; two shards are used for training.
NUM_SHARDS = 100
TRAINING_SHARDS = (66, 67)

# Fraction of examples used for training, seed for that split, and the solver's iteration limit.
TRAIN_SHARE = 0.2
SEED = 666
MAX_ITERATIONS = 100

# Validation curves are downsampled to approximately this many thresholds.
CURVE_BINS = 100

# Suggestions are only written for nodes in this inclusive id range.
SERVED_IDS = (1, 20_000_000)
