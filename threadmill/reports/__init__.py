"""Reports on one snapshot: activity, tags, questions and users. All days, months and years are UTC."""
