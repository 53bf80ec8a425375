"""Plans: dimension and fact builds, reports, audits and source-side queries."""
