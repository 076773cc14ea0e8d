"""Query plan utilities for balanced, fault-tolerant jobs: skew handling, global ordering, reuse and iteration."""
