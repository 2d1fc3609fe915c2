"""DataFrame transformations for totals, reports and audits."""
