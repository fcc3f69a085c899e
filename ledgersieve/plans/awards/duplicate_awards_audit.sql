-- The near-duplicate awards.
WITH awards AS ${silver_awards_build}
SELECT * FROM ${flagged_awards}
