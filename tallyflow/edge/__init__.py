"""HTTP access log analytics: user attribution, routing, rate limits, caching and bot detection."""
