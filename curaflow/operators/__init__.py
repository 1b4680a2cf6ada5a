"""Pure DataFrame transforms: validation rules, curated load, reports and audits."""
