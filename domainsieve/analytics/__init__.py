"""Analytics for the monthly run: audiences, rules, campaigns, thresholds and the visit graph."""
