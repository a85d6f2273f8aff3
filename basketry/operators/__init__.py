"""DataFrame -> DataFrame building blocks for the shop's data rules."""
