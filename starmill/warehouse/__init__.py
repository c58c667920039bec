"""Star schema warehouse: stage a load, merge it and publish all tables atomically."""
