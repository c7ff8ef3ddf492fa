"""Analytics beyond the standard reports: activity, supply and prices, demand, and similarity."""
