"""Train/test splitting."""

# Hold out about a quarter of the projects, with all their rows. Runs of the same project are near-duplicates, so a
# row-level split would leak training data into the test set.
PROJECT_SPLIT = (
    "IF(left(sha2(project_id, 256), 1) IN ('0', '1', '2', '3'), 'test', 'train')"
)
