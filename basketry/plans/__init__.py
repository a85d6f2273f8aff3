"""Named jobs: each reads the shop's tables under a folder and returns a result."""
