"""Models fitted across all watchlists: peer segments, role models, engagement and themes."""
