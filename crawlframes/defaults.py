"""Default options shared across jobs."""

KEYWORD = "lantern"
# Training cutoff (UTC): models train on earlier data and score later data.
TRAIN_BEFORE = "2025-03-22"
