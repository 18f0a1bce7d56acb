SELECT * FROM finding_counts
