"""Query plan utilities for graphs at scale: checkpoints, salted joins, ranking and iteration."""
