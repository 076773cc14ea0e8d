"""Models fitted to a corpus: parameter tuning and lexicon induction for the scorer, and product-level models."""
