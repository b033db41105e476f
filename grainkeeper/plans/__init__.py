"""Building blocks for efficient, evenly partitioned DataFrame plans at any scale."""
