"""Models that estimate values the star schema would otherwise zero-fill or exclude."""
