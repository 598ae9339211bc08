"""Query plan utilities shared across operators: checkpoints, salted joins, ranking and totals."""
