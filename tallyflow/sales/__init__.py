"""Sales domain logic: source parsing, the event format, totals, leaderboards and audits."""
