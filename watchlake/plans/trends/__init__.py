"""Historical trend analysis: growth, competition, video performance and monetization."""
