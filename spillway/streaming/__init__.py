"""Running micro-batch queries with checkpoints, triggers and retries."""
